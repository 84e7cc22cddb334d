"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator and a job of (spark, tables_dir) that applies it
to the tables `documents`, `benchmark` and `labels` of a folder:

    decontaminate  find and remove benchmark passages
    quality        nearest-neighbour quality scores in a latent space
    toxicity       toxicity classifier that ignores identity terms
    pseudonyms     format-preserving replacement of personal data
    secrets        credentials, told apart from widely copied examples
    syncmers       document fingerprints from context-free anchors
    near_dups      groups of nearly equal documents
    repeats        passages repeated across documents
    mixing         source mixture by target weights
    hilbert        shards that prune on several columns at once
"""
