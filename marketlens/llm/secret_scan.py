"""Secrets in whole texts, found through a trigram index.

Every rule's pattern gives a Boolean query over trigrams. Each task indexes a block of
texts, intersects the posting lists, and runs a pattern only over the texts that its
query admits; a pattern without mandatory trigrams runs over all of them. Blocks are
indexed and dropped one after another, so memory stays bounded and nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as t

from marketlens.llm.hashing import blocks, text_bytes
from marketlens.llm.trigrams import TrigramIndex, required


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: matches whose `group` is shorter than `least` characters are dropped."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0


def _any_case(*names: str) -> str:
    """A pattern for ASCII names in any mix of cases; `(?i)` would also admit other alphabets."""
    return "|".join("".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in name) for name in names)


_KEYWORDS = _any_case("password", "passwd", "secret", "token", "api_?key")

#: In the order in which kinds are listed.
RULES = (
    SecretRule("assign", rf"""({_KEYWORDS})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    SecretRule("access", r"AKIA[A-Z0-9]+", 18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    SecretRule("forge_token", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"xox[abeoprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("cloud_key", r"AIza[A-Za-z0-9_-]{35}"),
)

_SPAN = t.StructType([t.StructField("kind", t.StringType()), t.StructField("start", t.IntegerType()), t.StructField("end", t.IntegerType())])


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES, key: str = "doc_id") -> DataFrame:
    """`key` and `secrets` of every document: an array of (kind, start, end), by start and then rule.

    Positions count code points and `end` is exclusive. For one kind, matches are the
    leftmost ones that do not overlap. A null or empty text has an empty array, and every
    row gives one row, repeated keys included.
    """
    schema = t.StructType([docs.schema[key], t.StructField("secrets", t.ArrayType(_SPAN, False), False)])
    rules = tuple(rules)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = [required(rule.pattern) for rule in rules]
        patterns = [re.compile(rule.pattern) for rule in rules]
        index = TrigramIndex(queries)
        span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        for batch in batches:
            for block in blocks(batch, "text", 8_000_000):
                found = _scan_block(block.column("text"), rules, patterns, queries, index)
                yield pa.RecordBatch.from_arrays([block.column(key), pa.array(found, pa.list_(span))], names=[key, "secrets"])

    return docs.select(key, "text").mapInArrow(scan, schema)


def _scan_block(column: pa.Array, rules: Sequence[SecretRule], patterns: list, queries: list, index: TrigramIndex) -> list[list[dict]]:
    texts = column.fill_null("").to_pylist()
    index.fill(*text_bytes(column))
    found: list[list[tuple]] = [[] for _ in texts]
    for order, (rule, pattern, query) in enumerate(zip(rules, patterns, queries, strict=True)):
        for row in index.search(query):
            for match in pattern.finditer(texts[row]):
                if len(match[rule.group]) >= rule.least:
                    found[row].append((match.start(), order, match.end()))
    return [[{"kind": rules[order].kind, "start": start, "end": end} for start, order, end in sorted(row)] for row in found]
