"""Operators that turn a web crawl into training data for language models.

| Module | Purpose |
| --- | --- |
| `warc` | write web archives and read them, tolerating corruption |
| `url_filter` | filter URLs using rules and learned path templates |
| `html_text` | extract the main text of pages |
| `language` | identify the languages of each document |
| `block_naming` | find exact duplicates without relying on hash equality |
| `chosen_path` | find near duplicates |
| `spotsigs` | fingerprint natural-language text |
| `bpe` | encode and decode tokens |
| `packing` | split tokens into training sequences |
| `sharding` | distribute rows across equal-sized shards |

Documents have the columns `doc_id` and `text`; pages have `page_id`, `url` and `html`. Ids are
nullable integers and need not be unique. The rest of the library does not depend on this
package.
"""
