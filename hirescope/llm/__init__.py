"""Operators that turn crawled documents into training data for language models.

Each module holds one operator with its own general interface, and the report
that applies it to a folder of stored tables:

* ``near_vectors``  - near-duplicate embeddings by binary codes and Hamming tables
* ``packing``       - documents packed into fixed-length token sequences
* ``shingle_join``  - documents whose word shingles overlap, by prefix filtering
* ``chat_format``   - conversations rendered by a template, with loss spans
* ``nearest``       - exact top-k inner products by Voronoi groups
* ``token_files``   - token ids in ORC files with indexes on the document id
* ``main_text``     - the article text of web pages by tag-path ratios
* ``mixing``        - sources mixed to target weights
* ``quality``       - a quality score from an additive model with interactions
* ``sharding``      - shards of near-equal bytes by differencing
* ``prefix_tree``   - openings that conversations share, in double-array tries
* ``line_dedup``    - lines that an earlier document holds, by levelled sorted runs
* ``spelling``      - words grouped with their correct spelling, by Bloom-guided edits

``storage``, ``numbering``, ``components`` and ``tokens`` are shared helpers.
"""
