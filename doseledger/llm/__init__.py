"""Operators that prepare a text corpus for training language models.

| Module               | Task                      | Method                                     |
| -------------------- | ------------------------- | ------------------------------------------ |
| `mixing`             | Source mixing             | Poisson replication                        |
| `simhash`            | Near-duplicate clustering | Grid range join on segment bit counts      |
| `language_id`        | Language identification   | Prediction by partial matching             |
| `decontamination`    | Benchmark decontamination | Aho-Corasick automaton                     |
| `nearest_neighbours` | Vector similarity search  | Stable projections in a kd-tree            |
| `personal_data`      | PII detection and masking | Offset-preserving deobfuscation            |
| `token_counts`       | Token counts, any length  | Merging overlapping chunks                 |
| `language_model`     | Text likelihood scoring   | Weighted backoff automaton                 |
| `warc`               | Web archive parsing       | Segment reassembly and chunked decoding    |
| `quality`            | Quality scoring           | Neighbour voting in latent-semantic space  |
| `licenses`           | License names and notices | Diagonal voting on word k-grams            |
| `token_alignment`    | Tokenizer alignment       | Pointer jumping over overlapping tokens    |
| `lexical_search`     | BM25 document ranking     | Dual-tree search on coordinate maxima      |

The rest of the library does not depend on this package.
"""
