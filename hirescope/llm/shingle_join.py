"""Documents whose sets of word shingles overlap, by rare-first prefix filtering.

Two sets as similar as asked for must share one of their first few shingles,
if all sets are ordered alike; ordering rare shingles first keeps those
prefixes apart. The join runs in steps that each grow with the input:

1. Count in how many documents every shingle occurs. Shingles of one document
   alone can match nothing, so a document with enough of them is done.
2. Join the others on the shingles of their prefixes. Pairs that differ too
   much in length, that meet too late in their order (positional filter), or
   whose signatures differ in too many bits (suffix filter) are dropped; what
   is left ties documents into small clusters.
3. Bring each cluster's sets together and verify its pairs.

Equal sets are compared as one. Large groups of any kind are split into blocks;
tasks report which documents they tie together rather than all pairs, and pairs
of different blocks are compared only where they are not tied yet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm.components import connected_components, local_components
from hirescope.llm.shingles import mixed, shingle_sets
from hirescope.llm.storage import written_table

# Documents whose shingles travel together; below 65,536, as places take two bytes.
CHUNK_DOCS = 4_000
CHUNK_CHARS = 3 << 20
CHARS_PER_PART = 8 << 20
BLOCK_ROWS = 512
ROWS_PER_TASK = 20_000

# Counting tells shingles apart by 48 bits. A rare clash shifts their order alike everywhere.
KEY_BYTES = 6


def _keys(grams: np.ndarray) -> bytes:
    return grams.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES].tobytes()


def _grams(keys: bytes) -> np.ndarray:
    wide = np.zeros((len(keys) // KEY_BYTES, 8), np.uint8)
    wide[:, :KEY_BYTES] = np.frombuffer(keys, np.uint8).reshape(-1, KEY_BYTES)
    return wide.view("<u8").ravel()


def _signature(grams: np.ndarray, size: int) -> bytes:
    """Parity of the shingles in each of 256 or more bins, more for larger sets.

    Two signatures differ in no more bits than their sets differ in shingles.
    """
    bins = 1 << max(8, (size // 2).bit_length())
    odd = np.bincount((mixed(grams) % np.uint64(bins)).astype(np.int64), minlength=bins) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def _differing_bits(signatures: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Lower bound for how many shingles the pairs' sets differ in."""
    shortest = min(map(len, signatures))
    folded = np.stack([np.bitwise_xor.reduce(np.frombuffer(s, np.uint8).reshape(-1, shortest))
                       if len(s) > shortest else np.frombuffer(s, np.uint8) for s in signatures])
    folded = folded.view(np.uint64)
    return np.bitwise_count(folded[left] ^ folded[right]).sum(1, dtype=np.int64)


def _least_shared(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Fewest common shingles of two similar sets, from the sum of their sizes."""
    return -(-percent * sizes // (100 + percent))


def shared_shingles(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Each document's set size, fingerprint, and what it shares with others.

    Returns ``doc_id, n_shingles, fingerprint, prefix, first_place, signature,
    shared``. ``shared`` holds the shingles found in other documents as well,
    rarest first; ``prefix`` those of them within the set's prefix, from place
    ``first_place`` on. Both are null for documents that can match nothing.
    """
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = chars // CHARS_PER_PART + 12
    # A chunk's head row has its documents' ids, set sizes and fingerprints; the
    # others its shingles of one part, with the places of their documents. A
    # shingle that several documents of the chunk hold is counted as one entry,
    # with their number above CHUNK_DOCS as its place, so a passage found
    # everywhere costs its part one entry a chunk; the documents' places stay
    # with the head row.
    columns = ["chunk", "head", "docs", "keys", "marks"]

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            ends = batch["text"].str.len().fillna(0).cumsum() // CHUNK_CHARS
            pieces = ends.astype(int) * (len(batch) + 1) + np.arange(len(batch)) // CHUNK_DOCS
            for _, piece in batch.groupby(pieces, sort=False):
                chunk += 1
                grams, places = shingle_sets(piece["text"].tolist(), words)
                sizes = np.diff(places)
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(mixed(grams ^ np.uint64(s)))])
                        for s in (1, 2)]
                marks = np.stack([s[places[1:]] - s[places[:-1]] for s in sums], 1)
                known = piece["known"].to_numpy(bool)
                ids = piece["doc_id"].to_numpy(np.int64)
                rows = [(-1 - chunk % parts, chunk, True, ids.tobytes(), sizes.tobytes(),
                         marks.tobytes() + known.tobytes())]
                of_doc = np.repeat(np.arange(len(piece), dtype="<u2"), sizes)
                usable = known[of_doc]
                grams, of_doc = grams[usable] & np.uint64(2**48 - 1), of_doc[usable]
                order = np.argsort(grams, kind="stable")
                grams, of_doc = grams[order], of_doc[order]
                first = np.flatnonzero(np.diff(grams, prepend=~grams[:1]))
                times = np.diff(first, append=len(grams))
                several = np.repeat(times > 1, times)
                if several.any():
                    rows.append((-1 - chunk % parts, chunk, False, of_doc[several].tobytes(),
                                 _keys(grams[several]), None))
                grams = grams[first]
                of_doc = np.where(times > 1, CHUNK_DOCS + times, of_doc[first]).astype("<u2")
                part = (grams % np.uint64(parts)).astype(np.int64)
                # Places in ascending order take far less room once compressed.
                order = np.lexsort((of_doc, part))
                cuts = np.searchsorted(part[order], np.arange(parts + 1))
                for p in np.flatnonzero(np.diff(cuts)):
                    own = order[cuts[p]:cuts[p + 1]]
                    rows.append((p, chunk, False, of_doc[own].tobytes(), _keys(grams[own]),
                                 None))
                yield pd.DataFrame(rows, columns=["part", *columns])

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        if rows["part"].iat[0] < 0:
            return rows.drop(columns="part")
        grams = _grams(b"".join(rows["keys"]))
        docs = np.frombuffer(b"".join(rows["docs"]), "<u2")
        order = np.argsort(grams)
        ordered = grams[order]
        new = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        del ordered
        holders = np.maximum(docs.astype(np.int32) - CHUNK_DOCS, 1)
        times = np.add.reduceat(holders[order], new, dtype=np.int64)
        found = np.empty(len(grams), "<u4")
        found[order] = np.repeat(times.astype("<u4"), np.diff(new, append=len(grams)))
        del order, holders
        ends = np.cumsum(rows["docs"].str.len() // 2)
        out = []
        for chunk, start, end in zip(rows["chunk"], [0, *ends], ends):
            own = start + np.flatnonzero(found[start:end] > 1)
            out.append((chunk, False, docs[own].tobytes(), _keys(grams[own]),
                        found[own].tobytes()))
        return pd.DataFrame(out, columns=columns)

    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        head = rows[rows["head"]].iloc[0]
        ids, sizes = np.frombuffer(head["docs"], np.int64), np.frombuffer(head["keys"], np.int64)
        known = np.frombuffer(head["marks"][16 * len(ids):], bool)
        counted = rows[~rows["head"] & rows["marks"].notna()]
        of_doc = np.frombuffer(b"".join(counted["docs"]), "<u2")
        grams = _grams(b"".join(counted["keys"]))
        found = np.frombuffer(b"".join(counted["marks"]), "<u4")
        several = np.flatnonzero(of_doc >= CHUNK_DOCS)
        if len(several):
            held = rows[~rows["head"] & rows["marks"].isna()].iloc[0]
            own = _grams(held["keys"])
            several = several[np.argsort(grams[several])]
            times = found[several[np.searchsorted(grams[several], own)]]
            alone = of_doc < CHUNK_DOCS
            of_doc = np.concatenate([of_doc[alone], np.frombuffer(held["docs"], "<u2")])
            grams = np.concatenate([grams[alone], own])
            found = np.concatenate([found[alone], times])
        order = np.lexsort((grams, found, of_doc))
        grams, cuts = grams[order], np.searchsorted(of_doc[order], np.arange(len(ids) + 1))
        out = []
        for i, (doc_id, size) in enumerate(zip(ids.tolist(), sizes.tolist())):
            own = grams[cuts[i]:cuts[i + 1]]
            alone = size - len(own)
            prefix = own[:max(0, size + percent * size // -100 + 1 - alone)]
            row = (doc_id, known[i], size, head["marks"][16 * i:16 * i + 16])
            if len(prefix):
                row += (prefix.astype(np.int64), alone, _signature(own, size), own.tobytes())
            out.append(row + (None,) * (8 - len(row)))
        found = pd.DataFrame(out, columns=["doc_id", "known", "n_shingles", "fingerprint",
                                           "prefix", "first_place", "signature", "shared"])
        return found.astype({"first_place": "Int64"})

    packed = "chunk long, head boolean, docs binary, keys binary, marks binary"
    # pandas would turn the ids beside a missing one into floats.
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc_id"),
                        F.col("doc_id").isNotNull().alias("known"), F.col("text"))
    return (texts.mapInPandas(deal, f"part long, {packed}")
            .groupBy("part").applyInPandas(count, packed)
            .groupBy("chunk").applyInPandas(
                gather, "doc_id long, known boolean, n_shingles long, fingerprint binary, "
                        "prefix array<long>, first_place long, signature binary, shared binary")
            .withColumn("doc_id", F.when(F.col("known"), F.col("doc_id"))).drop("known"))


def _tied(ids: np.ndarray, left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """Edges from each linked row to the smallest id that the pairs tie it to."""
    order = np.argsort(ids, kind="stable")
    place = np.argsort(order, kind="stable")
    roots = ids[order[local_components(place[left], place[right], len(ids))[place]]]
    return [(a, b) for a, b in zip(ids.tolist(), roots.tolist()) if a != b]


def _in_groups(rows: DataFrame, keys: list[str], compare, rows_each: int) -> DataFrame:
    """Edges that ``compare`` finds in each group of ``keys``.

    Where rows are marked as visitors or not, only pairs of one of each whose
    components differ are compared. Groups are mostly tiny, so a task call takes
    many of them.
    """
    def every(rows: pd.DataFrame) -> pd.DataFrame:
        edges, columns = [], {name: rows[name].to_numpy() for name in rows.columns}
        for _, own in rows.groupby(keys, sort=False).indices.items():
            group = {name: column[own] for name, column in columns.items()}
            left, right = np.triu_indices(len(own), 1)
            if "visitor" in group:
                new = ((group["visitor"][left] != group["visitor"][right])
                       & (group["component"][left] != group["component"][right]))
                left, right = left[new], right[new]
            if len(left):
                edges += _tied(group["doc_id"], *compare(group, left, right))
        return pd.DataFrame(edges, columns=["a", "b"], dtype=np.int64)

    calls = rows.count() // rows_each + 12
    return (rows.withColumn("_call", F.pmod(F.xxhash64(*keys), F.lit(calls)))
            .groupBy("_call").applyInPandas(every, "a long, b long"))


def _ties(rows: DataFrame, keys: list[str], compare, rows_each: int, purpose: str) -> DataFrame:
    """Edges that connect the same documents as all pairs ``compare`` finds within groups.

    A large group is dealt to blocks, and its smallest document visits them all.
    That mostly ties the group together, and pairs that are tied already need no
    look. Only documents outside the group's main component then visit every
    other block, so a group of near-equal texts costs about its own size.
    """
    sizes = (rows.groupBy(*keys).agg(F.count("*").alias("_rows"), F.min("doc_id").alias("_guest"))
             .where("_rows > 1").withColumn("blocks", F.ceil(F.col("_rows") / BLOCK_ROWS).cast("int")))

    def all_of(count: str):
        return F.sequence(F.lit(0), F.col(count) - 1)

    home = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    dealt = written_table(
        rows.join(sizes, keys).withColumn("home", home)
        .withColumn("block", F.explode(F.when(F.col("doc_id") == F.col("_guest"), all_of("blocks"))
                                       .otherwise(F.array("home")))).drop("_rows", "_guest"), purpose)
    edges = written_table(_in_groups(dealt.drop("home", "blocks"), [*keys, "block"], compare,
                                     rows_each), f"{purpose}-ties")
    large = dealt.where("blocks > 1 and block = home")
    if large.isEmpty():
        return edges
    known = connected_components(edges).withColumnRenamed("node", "doc_id")
    placed = large.join(known, "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id"))
    main = (placed.groupBy(*keys, "component").agg(F.count("*").alias("n")).groupBy(*keys)
            .agg(F.max_by("component", F.struct("n", "component")).alias("main"),
                 (F.sum("n") - F.max("n")).alias("rest")).where("rest > 0")
            .withColumn("waves", F.ceil(F.col("rest") / BLOCK_ROWS).cast("int")))
    placed = placed.join(main, keys)
    wave = F.pmod(F.xxhash64("doc_id", F.lit("wave")), F.col("waves")).cast("int")
    hosts = placed.withColumn("wave", F.explode(all_of("waves"))).withColumn("visitor", F.lit(False))
    guests = (placed.where("component <> main").withColumn("wave", wave)
              .withColumn("block", F.explode(all_of("blocks"))).withColumn("visitor", F.lit(True)))
    left = ["home", "blocks", "main", "rest", "waves"]
    visits = written_table(hosts.drop(*left).unionByName(guests.drop(*left)), f"{purpose}-visits")
    return edges.union(_in_groups(visits, [*keys, "block", "wave"], compare, rows_each))


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Classes of documents linked by a Jaccard similarity of ``percent`` or more.

    ``docs`` needs ``doc_id, text``; other columns are left out. Returns one row
    per input row: ``doc_id, n_shingles, component_id`` (the smallest id
    reachable by links, itself included). Null, empty and white-space texts have
    no shingles and link with nothing, nor do rows without an id, whose
    component is null. Rows that repeat an id count as one document. An empty
    table stays empty.
    """
    sets = written_table(shared_shingles(docs, words, percent), "shingle-sets")
    distinct = written_table(
        sets.where("prefix is not null").groupBy("fingerprint")
        .agg(F.min_by(F.struct("doc_id", "n_shingles", "prefix", "first_place", "signature",
                               "shared"), "doc_id").alias("row"))
        .select("fingerprint", "row.*"), "shingle-distinct")

    postings = distinct.select("doc_id", "n_shingles", "signature", "first_place",
                               F.posexplode("prefix").alias("nth", "gram"))

    def may_match(group: dict[str, np.ndarray], left: np.ndarray, right: np.ndarray):
        size = group["n_shingles"]
        rest = size - group["first_place"] - group["nth"]
        both = size[left] + size[right]
        shared = _least_shared(both, percent)
        fits = (np.minimum(size[left], size[right]) >= shared) & (
            np.minimum(rest[left], rest[right]) >= shared)
        left, right, most = left[fits], right[fits], (both - 2 * shared)[fits]
        if len(left):
            # Shingles of one document alone are in no signature, but differ for certain.
            near = _differing_bits(group["signature"], left, right) <= most
            left, right = left[near], right[near]
        return left, right

    candidates = _ties(postings, ["gram"], may_match, ROWS_PER_TASK, "shingle-postings")
    clusters = connected_components(written_table(candidates, "shingle-candidates"))
    members = clusters.select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))
    members = members.union(members.select("cluster", "cluster").distinct())

    def match(group: dict[str, np.ndarray], left: np.ndarray, right: np.ndarray):
        size = group["n_shingles"]
        grams = [np.frombuffer(g, np.uint64) for g in group["shared"]]
        _, code = np.unique(np.concatenate(grams), return_inverse=True)
        row = np.repeat(np.arange(len(size)), [len(g) for g in grams])
        common = np.zeros((len(size), len(size)), np.float32)
        order = np.argsort(code, kind="stable")
        code, row, width = code[order], row[order], 4_096
        for start in range(0, int(code[-1]) + 1, width):
            own = slice(*np.searchsorted(code, [start, start + width]))
            has = np.zeros((len(size), width), np.float32)
            has[row[own], code[own] - start] = 1
            common += has @ has.T
        shared = common[left, right].astype(np.int64)
        similar = 100 * shared >= percent * (size[left] + size[right] - shared)
        return left[similar], right[similar]

    sized = distinct.select("doc_id", "n_shingles", "shared").join(members, "doc_id")
    links = _ties(sized, ["cluster"], match, ROWS_PER_TASK // 10, "shingle-clusters")
    linked = connected_components(written_table(links, "shingle-links"))
    classes = distinct.select("fingerprint", F.col("doc_id").alias("node")).join(
        linked, "node", "left").select("fingerprint",
                                       F.coalesce("component", "node").alias("class"))
    found = sets.select("doc_id", "n_shingles",
                        F.when(F.col("prefix").isNotNull(), F.col("fingerprint"))
                        .alias("fingerprint")).join(classes, "fingerprint", "left")
    return found.select("doc_id", "n_shingles",
                        F.coalesce("class", "doc_id").alias("component_id"))


def similar_documents_report(spark: SparkSession, tables_dir: str, words: int = 4,
                             percent: int = 85) -> DataFrame:
    """Shingle count and class of every stored document."""
    return similar_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), words, percent)
