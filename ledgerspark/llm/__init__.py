"""Operations on text corpora for language-model training data.

Each module is one operation on a table of texts, vectors or conversations:

* ``ann``            - nearest neighbours through a permutation index
* ``toxicity``       - counterfactually regularised toxicity classifier
* ``token_blocks``   - token ids in patched frame-of-reference blocks
* ``bpe``            - byte-pair encoding and decoding by a pair occurrence index
* ``chat``           - conversations merged into prefix trees
* ``substring``      - repeated long passages through a compacted de Bruijn graph
* ``quality_rules``  - rule bitmask ledger with versioned policies
* ``packing``        - best-fit-decreasing packing into training windows
* ``simhash``        - SimHash near-duplicates by a binary trie self-join
* ``token_counts``   - token counts per text
* ``vector_duplicates`` - near-duplicate vectors by cross-polytope hashing
* ``divergence``     - how far sources of a language lie apart in their vocabulary
* ``repetition``     - periodic runs of words, found through string synchronising sets

``queries`` applies each to whole tables with production parameters.
"""
