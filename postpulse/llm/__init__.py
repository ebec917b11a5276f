"""Text corpus preprocessing for language model training.

| Module | Purpose |
| --- | --- |
| `toxicity` | Score texts with Kneser-Ney models of toxic and non-toxic language |
| `url_filter` | Allow or block URLs using rules and character-level models |
| `personal_data` | Detect and redact PII: e-mail addresses, IP addresses, card and phone numbers |
| `class_model` | Compute each text's perplexity under a class-based bigram model |
| `exact_dedup`, `simhash`, `embedding_dedup` | Detect exact duplicates and near-duplicates |
| `mixing` | Interleave sources in target proportions |
| `sharding` | Assign groups of documents to size-balanced shards |
| `bpe` | Encode texts as token ids and decode them |

`jobs` runs each module on a directory of tables, and `model_store` persists fitted models for
later jobs. Nothing else in the library depends on this package.
"""
