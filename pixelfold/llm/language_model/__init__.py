"""A corpus-wide Kneser-Ney trigram model, stored as sharded Elias-Fano tries.

No single machine holds the full model. ``training`` partitions trigrams by context and writes one trie file per shard.
``scoring`` routes each text's trigrams to the same shards and looks them up in the memory-mapped trie files.
"""
