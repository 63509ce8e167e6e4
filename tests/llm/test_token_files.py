"""Token files: exact round trip, order, and the index settings in the files."""

import glob

import pyarrow.orc as orc
from tokenizers import Tokenizer

from hirescope.llm import token_files, tokens

SCHEMA = "doc_id long, text string, ids string, n_tokens string"


def test_round_trip(spark, tmp_path):
    rows = [(i * 7 % 101, f"Some words {i}\n" * (i % 9)) for i in range(101)]
    rows += [(500, None), (501, ""), (502, "long " * 20_000), (None, "no id"), (7, "again")]
    docs = spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA)
    path = tokens.tokenizer_file()
    folder = str(tmp_path / "ids")
    token_files.write_token_files(docs, folder, path)
    found = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r.start)
    plain = Tokenizer.from_file(path)
    at, keys = 0, []
    want = sorted((str(i), plain.encode(t or "", add_special_tokens=False).ids + [1])
                  for i, t in rows)
    for r in found:
        assert (r.start, r.n_tokens) == (at, len(r.ids))
        at += r.n_tokens
        keys.append(-1 if r.doc_id is None else r.doc_id)
    assert keys == sorted(keys)
    assert sorted((str(r.doc_id), r.ids) for r in found) == want
    stride = {orc.ORCFile(f).row_index_stride for f in glob.glob(f"{folder}/*.orc")}
    assert stride == {token_files.ROWS_PER_INDEX}


def test_an_empty_table_gives_no_rows(spark, tmp_path):
    folder = str(tmp_path / "none")
    token_files.write_token_files(spark.createDataFrame([], SCHEMA), folder,
                                  tokens.tokenizer_file())
    assert token_files.read_token_files(spark, folder).count() == 0
