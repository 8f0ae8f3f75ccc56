"""Mix sources to target weights in blocks of words. Uses only Spark built-ins, so no Python runs on executors.

1. Each source's documents are concatenated in pseudorandom order and packed into fixed-length blocks.
2. Each slot of an output shard samples a source in proportion to the targets, so per-shard counts are multinomial.
3. Each source's draws are numbered across shards, and a keyed permutation maps each draw number to a block.
   Every epoch uses a new permutation, so blocks are sampled without replacement within an epoch.
4. The sampled blocks are joined to their documents on block index.

Sampling variance would leave a source slightly off target and could exceed its epoch limit. To correct this, excess
draws are dropped, missing draws are added to random shards, and the last draw is truncated to the exact word count.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from tagtide.llm.relations import (
    document_key,
    find_skewed_groups,
    join_groups,
    deduplicate_by_key,
    with_offsets,
)
from tagtide.operators.joins import Lookup
from tagtide.session import materialize, materialize_with_metrics, repartition_if_small

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_SHUFFLE_PASSES = 64
# Maximum number of equal-weight buckets (cells) used to match slots to sources with an equi-join.
_N_CELLS = 2**16


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for mixing sources.

    ``pieces`` has one row per document span in a sampled block: the block's ``shard`` and ``slot``, the span's
    offset in the block (``place``), the ``epoch``, the document ``key`` and the word range ``first_word:end_word``.
    """

    documents: DataFrame
    packed: DataFrame
    pieces: DataFrame

    def report(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken`` and ``source`` per input row."""
        sampled_counts = self.pieces.groupBy("row_id").agg(
            F.sum(col("end_word") - col("first_word")).alias("taken")
        )
        return (
            self.packed.join(sampled_counts, "row_id", "left")
            .fillna(0, "taken")
            .select(
                "key.doc_id", "size", "source_size", "target", "taken", "key.source"
            )
        )

    def texts(self) -> DataFrame:
        """Return the mix in the input schema, with one row per document for each epoch in which it is sampled.

        Fully sampled documents are unchanged. If the last epoch samples only part of a document, its ``text``
        contains only the sampled words.
        """
        samples = self.pieces.groupBy("row_id", "key", "size", "epoch").agg(
            F.sum(col("end_word") - col("first_word")).alias("taken"),
            sort_array(collect_list(struct("first_word", "end_word"))).alias("spans"),
        )
        text = when(col("taken") == col("size"), col("row.text")).otherwise(
            array_join(_span_texts(), "")
        )
        return (
            self._with_rows(samples)
            .select(col("row").withField("text", text).alias("row"))
            .select("row.*")
        )

    def blocks(self) -> DataFrame:
        """Return training sequences with ``shard``, ``slot``, ``source`` and ordered ``(doc_id, text)`` parts."""
        spans = collect_list(
            struct("first_word", "end_word", "shard", "slot", "place")
        ).alias("spans")
        samples = self._with_rows(self.pieces.groupBy("row_id", "key").agg(spans))
        spans_with_text = zip_with(
            "spans", _span_texts(), lambda span, text: span.withField("text", text)
        )
        parts = samples.select("key.*", inline(spans_with_text))
        sorted_parts = sort_array(collect_list(struct("place", "doc_id", "text")))
        return parts.groupBy("shard", "slot", "source").agg(
            transform(sorted_parts, lambda part: part.dropFields("place")).alias(
                "parts"
            )
        )

    def _with_rows(self, samples: DataFrame) -> DataFrame:
        """Join each sample to its document's ``row``, spreading heavily duplicated keys across tasks to avoid skew."""
        key_hash = xxhash64("key").alias("key_hash")
        rows = self.documents.select(struct("*").alias("row"), _document_source_key())
        key_counts = (
            self.packed.filter("size > 0")
            .groupBy(key_hash)
            .agg(count("*").alias("n_copies"))
        )
        hot_keys, n_hot_keys = materialize_with_metrics(
            find_skewed_groups(key_counts, "n_copies"), count("*")
        )
        if not n_hot_keys:
            return deduplicate_by_key(rows).join(samples, "key")

        def join_hot_keys(df: DataFrame, how: str) -> DataFrame:
            return (
                df.select("*", key_hash)
                .join(broadcast(hot_keys), "key_hash", how)
                .drop("key_hash")
            )

        samples = materialize(samples)
        hot_rows = materialize(deduplicate_by_key(join_hot_keys(rows, "inner")))
        hot_joined = join_groups(
            join_hot_keys(samples, "left_semi"),
            hot_rows,
            "key",
            "n_copies",
            ["row_id"],
            bulky=True,
        )
        return (
            deduplicate_by_key(rows)
            .join(join_hot_keys(samples, "left_anti"), "key")
            .unionByName(hot_joined.drop("n_copies"))
        )


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] | dict[str | None, float],
    budget: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` times the word count of ``documents``, allocated to each ``source`` by ``weights``.

    ``weights`` is either a dict by source (missing sources get 0) or a sequence cycled over the sources in code
    point order. Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed.
    Each source meets its target to the nearest word. The result is deterministic for a given input and ``seed``.

    Words are split on ASCII whitespace. A null source is treated as a separate source and sorts last. Null or empty
    text has size 0 and is never sampled. Long texts can span any number of blocks. Rows with null ids and duplicate
    rows are treated as ordinary documents; rows with the same id, source and text all take their other columns from
    one of them. Empty input gives an empty mix. Other columns do not affect sampling, regardless of their names.
    """
    size = coalesce(
        regexp_count(col("text").cast("string"), lit(f"[^{_WHITESPACE_CHARS}]+")),
        lit(0),
    ).cast("long")
    # Wrap the source in a struct to make it a null-safe join and grouping key.
    doc_sizes = materialize(
        repartition_if_small(documents.select("doc_id", "source", "text"))
        .select(
            _document_source_key(),
            size.alias("size"),
            monotonically_increasing_id().alias("row_id"),
        )
        .withColumns(
            {"stream": struct("key.source"), "turn": xxhash64(lit(seed), "key")}
        )
    )
    sources = _with_targets(_weighted_sources(doc_sizes, weights), budget, max_epochs)
    sources, n_slots = _with_quotas(sources, block_words)
    draws = _sample_blocks(sources, n_slots, block_words, shard_blocks, seed)

    targets = Lookup.of(
        sources.select(_source_name().alias("name"), "number", "source_size", "target")
    )
    doc_offsets = with_offsets(
        doc_sizes, ["stream"], ["turn", "key", "row_id"], col("size"), "offset"
    )
    packed = materialize(
        targets.join_to(doc_offsets.withColumn("name", _source_name()), ["name"]).drop(
            "name", "stream", "turn"
        )
    )
    return MixPlan(
        documents, packed, _join_documents_to_draws(packed, draws, block_words)
    )


def permute_index(index: Column, n: Column, *keys: Column) -> Column:
    """Map ``index`` through a keyed pseudorandom permutation of ``0 .. n - 1``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which needs no lookup table and works for any ``n``.
    """

    def swap_or_not(position: Column, round_id: Column) -> Column:
        partner = pmod(pmod(xxhash64(*keys, round_id), n) - position, n)
        return when(
            xxhash64(*keys, round_id, greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return aggregate(
        sequence(lit(1), lit(_SHUFFLE_PASSES)), index.cast("long"), swap_or_not
    )


def _document_source_key() -> Column:
    return document_key().withField("source", col("source").cast("string")).alias("key")


def _source_name() -> Column:
    """Encode the source as a non-null string key."""
    return coalesce(concat(lit("="), "stream.source"), lit(""))


def _weighted_sources(
    doc_sizes: DataFrame, weights: Sequence[float] | dict[str | None, float]
) -> DataFrame:
    """Return one row per source with its ``number`` (index in code point order), ``source_size`` and ``weight``."""
    is_mapping = isinstance(weights, dict)
    values = [float(weight) for weight in (weights.values() if is_mapping else weights)]
    if not values or min(values) < 0:
        raise ValueError("There must be weights, and none may be negative")
    totals = doc_sizes.groupBy("stream", isnull("stream.source").alias("last")).agg(
        F.sum("size").alias("source_size")
    )
    sources = with_offsets(totals, [], ["last", "stream"], lit(1), "number")
    if is_mapping:
        names = lit(["" if source is None else f"={source}" for source in weights])
        weight = coalesce(
            try_element_at(map_from_arrays(names, lit(values)), _source_name()),
            lit(0.0),
        )
    else:
        weight = get(lit(values), (col("number") % len(values)).cast("int"))
    return sources.select("stream", "number", "source_size", weight.alias("weight"))


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until uncapped sources use up the budget."""
    sources, n_words, total_weight = materialize_with_metrics(
        sources, F.sum("source_size"), F.sum("weight")
    )
    max_words = max_epochs * col("source_size")
    words_per_weight = budget * n_words / total_weight if total_weight else 0.0
    prev_n_capped = 0
    while True:
        is_capped = max_words < col("weight") * words_per_weight
        n_capped, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, max_words)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target",
                least(max_words.cast("double"), col("weight") * words_per_weight),
            )
        words_per_weight = (budget * n_words - capped_words) / uncapped_weight
        prev_n_capped = n_capped


def _with_quotas(sources: DataFrame, block_words: int) -> tuple[DataFrame, int]:
    """Add each source's word ``quota``, required ``n_draws`` and range of one ticket per draw; also return total draws."""

    def count_blocks(words_expr: str) -> Column:
        return expr(f"(({words_expr}) + {block_words - 1}) div {block_words}")

    full_epochs = expr("quota div greatest(source_size, 1)")
    remainder_expr = "quota % greatest(source_size, 1)"
    quotas = sources.withColumns(
        {
            "quota": F.round("target").cast("long"),
            "n_blocks": count_blocks("source_size"),
        }
    )
    quotas = quotas.withColumn(
        "n_draws", full_epochs * col("n_blocks") + count_blocks(remainder_expr)
    )
    source_ranges = with_offsets(quotas, [], ["number"], col("n_draws"), "first_ticket")
    source_ranges, n_draws = materialize_with_metrics(source_ranges, F.sum("n_draws"))
    return source_ranges, n_draws or 0


def _count_draws_per_shard(
    sources: DataFrame, n_slots: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Count draws per source and shard. Each slot picks the source whose range contains a uniform random ``ticket``."""
    bucket_width = max(shard_blocks, math.ceil(n_slots / _N_CELLS))
    source_buckets = sources.filter("n_draws > 0").withColumn(
        "cell",
        expr(
            f"explode(sequence(first_ticket div {bucket_width}, (first_ticket + n_draws) div {bucket_width}))"
        ),
    )
    slots = sources.sparkSession.range(n_slots).select(
        expr(f"id div {shard_blocks}").alias("shard"),
        pmod(xxhash64(lit(seed), "id"), lit(max(n_slots, 1))).alias("ticket"),
    )
    return (
        slots.withColumn("cell", expr(f"ticket div {bucket_width}"))
        .join(source_buckets, "cell")
        .filter("ticket >= first_ticket and ticket < first_ticket + n_draws")
        .groupBy("number", "shard")
        .agg(count("*").alias("n"))
    )


def _sample_blocks(
    sources: DataFrame, n_slots: int, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Return the sampled source ``number``, ``epoch``, ``block`` and ``n_words`` for each ``shard`` and ``slot``."""
    counts = materialize(_count_draws_per_shard(sources, n_slots, shard_blocks, seed))
    initial_draws = with_offsets(
        counts, ["number"], ["shard"], col("n"), "before"
    ).selectExpr("number", "explode(sequence(before, before + n - 1)) as draw", "shard")
    draw_hash = xxhash64(lit(seed), "number", "draw")
    shortfall_draws = (
        sources.join(
            counts.groupBy("number").agg(F.sum("n").alias("n")), "number", "left"
        )
        .fillna(0, "n")
        .filter("n < n_draws")
        .selectExpr("number", "explode(sequence(n, n_draws - 1)) as draw")
        .withColumn(
            "shard", pmod(draw_hash, lit(max(1, math.ceil(n_slots / shard_blocks))))
        )
    )
    quotas = Lookup.of(
        sources.select("number", "source_size", "quota", "n_blocks", "n_draws")
    )
    draws = quotas.join_to(initial_draws.union(shortfall_draws), ["number"]).filter(
        "draw < n_draws"
    )

    # A source's last block may be partial. Keep it last in every epoch so each draw's word offset is known.
    index = col("draw") % col("n_blocks")
    n_full_blocks = expr(f"source_size div {block_words}")
    permuted_index = permute_index(
        index, n_full_blocks, lit(seed), col("number"), col("epoch")
    )
    remaining_words = (
        col("quota") - col("epoch") * col("source_size") - index * block_words
    )
    return draws.withColumn("epoch", expr("draw div n_blocks")).select(
        "shard",
        (
            row_number().over(
                Window.partitionBy("shard").orderBy(draw_hash, "number", "draw")
            )
            - 1
        ).alias("slot"),
        "number",
        "epoch",
        when(index < n_full_blocks, permuted_index).otherwise(index).alias("block"),
        least(remaining_words, lit(block_words)).alias("n_words"),
    )


def _join_documents_to_draws(
    packed: DataFrame, draws: DataFrame, block_words: int
) -> DataFrame:
    block_ids = expr(
        f"explode(sequence(offset div {block_words}, (offset + size - 1) div {block_words}))"
    )
    block_start = col("block") * block_words - col("offset")
    return (
        packed.filter("size > 0")
        .withColumn("block", block_ids)
        .join(materialize(draws), ["number", "block"])
        .select(
            *["shard", "slot", "epoch", "row_id", "key", "size"],
            greatest(-block_start, lit(0)).alias("place"),
            greatest(block_start, lit(0)).alias("first_word"),
            least(block_start + col("n_words"), "size").alias("end_word"),
        )
        .filter("first_word < end_word")
    )


def _span_texts() -> Column:
    """Extract the text of each of a document's ``spans``, preserving the whitespace after each word."""

    def extract_span(words: Column, span: Column) -> Column:
        start = span.first_word.cast("int")
        end = span.end_word.cast("int")
        return array_join(F.slice(words, start + 1, end - start), "")

    spaced_words = regexp_extract_all(
        "row.text", lit(f"[^{_WHITESPACE_CHARS}]+[{_WHITESPACE_CHARS}]*"), 0
    )
    # Wrap the words in an array so the text is split once per document instead of once per span.
    return transform(
        array(spaced_words),
        lambda words: transform("spans", lambda span: extract_span(words, span)),
    )[0]
