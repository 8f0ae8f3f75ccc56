"""Match the words of a text against a word list, such as a lexicon or the tracked keywords."""

import json
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    explode,
    from_json,
    isnotnull,
    lit,
    lower,
    pmod,
    sha2,
    transform,
    when,
)

from tagtide.functions.columns import once
from tagtide.functions.text import words
from tagtide.operators.joins import Lookup

# Lists of up to this many words are inlined in the query as a literal to avoid a shuffle.
INLINE_LIMIT = 20_000


class WordList:
    """A lookup table that maps each lowercase ``word`` to a single non-null ``value``.

    Small lists are inlined as a literal. Larger lists use a join, which works on batch DataFrames
    and micro-batches but not directly on a streaming DataFrame.
    """

    def __init__(self, entries: DataFrame, inline_limit: int = INLINE_LIMIT):
        self._entries = entries.select("word", "value")
        head = self._entries.withColumn("hash", F.hash("word")).take(inline_limit + 1)
        self._inline = head if len(head) <= inline_limit else None

    def attach(self, df: DataFrame, text_col: str, output_col: str) -> DataFrame:
        """Add an unordered array of the matched words' values, including duplicates. Null text yields null."""
        if self._inline is not None:
            return df.withColumn(
                output_col, self._inline_values(self._inline, text_col)
            )
        text_hash = sha2(text_col, 256).alias("_text")
        tokens = (
            df.select(text_col)
            .distinct()
            .select(text_hash, explode(words(text_col)).alias("word"))
        )
        matches = (
            self._lookup.join_to(tokens, ["word"])
            .groupBy("_text")
            .agg(collect_list("value").alias(output_col))
        )
        values = when(isnotnull(text_col), coalesce(output_col, array()))
        joined = Lookup.of(matches).join_to(
            df.select("*", text_hash), ["_text"], "left"
        )
        return joined.select(*df.columns, values.alias(output_col))

    @cached_property
    def _lookup(self) -> Lookup:
        return Lookup.of(self._entries.distinct())

    def _inline_values(self, entries: list[Row], text_col: str) -> Column:
        # Map lookups in Spark are linear scans, so hash-bucket the entries into many small maps.
        buckets = [{} for _ in range(len(entries) + 1)]
        for entry in entries:
            buckets[entry.hash % len(buckets)][entry.word] = entry.value
        value_type = self._entries.schema["value"].dataType.simpleString()
        hash_table = from_json(
            lit(json.dumps(buckets)), f"array<map<string,{value_type}>>"
        )
        return array_compact(
            transform(
                words(text_col),
                lambda word: hash_table[pmod(F.hash(word), lit(len(buckets)))][word],
            )
        )


class Keywords:
    """Matches tracked keywords in text as whole words, ignoring case."""

    def __init__(self, keywords: DataFrame, inline_limit: int = INLINE_LIMIT):
        self.words = keywords.select(lower("keyword").alias("word"))
        self._list = WordList(self.words.withColumn("value", col("word")), inline_limit)

    def attach(self, df: DataFrame, text_col: str = "content") -> DataFrame:
        """Add a ``keywords`` column with the distinct lowercase keywords matched in each row."""
        matched_keywords = coalesce(array_distinct("_mentions"), array())
        return self._list.attach(df, text_col, "_mentions").select(
            *df.columns, once(keywords=matched_keywords)
        )

    def track(self, df: DataFrame, text_col: str = "content") -> DataFrame:
        """Add the ``keywords`` column and filter to rows that match at least one keyword."""
        return self.attach(df, text_col).filter("size(keywords) > 0")
