"""Mixing sources to target weights, in shuffled blocks of a fixed number of tokens.

The documents of each source are laid end to end and cut into blocks. Every output shard draws from
a multinomial how many of its slots each source fills. A source's draws are numbered, and a keyed
permutation turns a number into a block, so a pass over a source repeats no block and needs no list
of them. Slots and blocks then meet in a join by index. Tokens are whitespace-separated words, and
texts are touched only by whoever asks for the result's content.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starchart.llm.arrays import expand_ranges, splitmix64
from starchart.llm.batches import (
    Columns,
    get_group_offsets,
    map_groups,
    map_text_chunks,
)
from starchart.llm.documents import (
    DOCUMENT_KEY_TYPE,
    deduplicate_documents,
    document_key,
    to_utf8_bytes,
)
from starchart.llm.words import NON_SPACE, split_words
from starchart.operators.grouping import attach, salted_join
from starchart.operators.numbering import number_in_order
from starchart.operators.running import with_start_offset
from starchart.scratch import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]*"
# Shards that draw from a common stock of blocks, in one task.
_SHARDS_PER_GROUP = 16
_FEISTEL_ROUNDS = 4


@dataclass(frozen=True)
class SourceMix:
    """A drawn mix, in three views: ``usage``, ``blocks`` and ``documents``."""

    docs: DataFrame
    layout: DataFrame
    excerpts: DataFrame

    def usage(self) -> DataFrame:
        """Per input row: ``size``, words ``taken``, and the size and ``target`` of its source."""
        taken = self.excerpts.groupBy("entry").agg(F.sum("words").alias("taken"))
        return self.layout.join(taken, "entry", "left").selectExpr(
            "document.doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def blocks(self) -> DataFrame:
        """Per ``shard`` and ``slot``: its ``source``, its ``tokens`` and their ``doc_ids``.

        Only the last block of a pass over a source can be short.
        """
        place = F.struct("shard", "slot", "start", "first", "words")
        places = F.collect_list(place).alias("places")
        wanted = self.excerpts.groupBy("entry", "document").agg(places)
        split = self._with_rows(wanted).select(
            "row.doc_id",
            "row.source",
            "places",
            _extract_matches(_WORD_PATTERN).alias("all_words"),
        )
        parts = split.selectExpr(
            "source",
            """inline(transform(places, place -> struct(
                place.shard, place.slot, place.start, doc_id,
                slice(all_words, place.first + 1, place.words) AS tokens)))""",
        )
        return (
            parts.groupBy("shard", "slot", "source")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(start, doc_id, tokens))) AS parts"
                )
            )
            .withColumns(
                {"tokens": F.flatten("parts.tokens"), "doc_ids": F.col("parts.doc_id")}
            )
            .drop("parts")
        )

    def documents(self, length_column: str | None = None) -> DataFrame:
        """The input rows, with all their columns, once for each pass that takes words from them.

        Where a pass takes only some blocks of a row, its ``text`` is cut to those words, and its
        ``length_column``, if it has one, counts the characters that are left.
        """
        takes = self.excerpts.groupBy("entry", "document", "epoch").agg(
            F.sort_array(F.collect_list(F.struct("first", "words"))).alias("parts"),
            (F.sum("words") == F.max("size")).alias("whole"),
        )
        split = self._with_rows(takes).withColumn(
            "all_words",
            F.when(
                ~F.col("whole"), _extract_matches(_WORD_PATTERN + _WHITESPACE_PATTERN)
            ),
        )
        cut = F.expr(
            """if(all_words IS NULL, row.text, concat_ws('', flatten(
                transform(parts, part -> slice(all_words, part.first + 1, part.words)))))"""
        )
        row = F.col("row").withField("text", F.col("cut"))
        if length_column in self.docs.columns:
            length = F.when(F.col("whole"), F.col("row")[length_column]).otherwise(
                F.length("cut")
            )
            row = row.withField(length_column, length)
        return split.withColumn("cut", cut).select(row.alias("row")).select("row.*")

    def _with_rows(self, wanted: DataFrame) -> DataFrame:
        return wanted.join(
            deduplicate_documents(self.docs, self.layout, "source"), "document"
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_epochs: int = 2,
    block_tokens: int = 1024,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> SourceMix:
    """Draw ``volume`` times the words of the corpus, shared by the ``weight`` of each ``source``.

    No source gives more than ``max_epochs`` times its size; the others share its excess by weight.
    Each gives exactly its target, rounded to a word, and no word more than ``max_epochs`` times.
    The same input and ``seed`` give the same mix, however it is partitioned.

    Null is a source like any other, and one without a positive weight gives nothing. Null and
    empty texts have size 0 and are never taken; long ones span many blocks. Repeated rows are
    separate documents, and may take their further columns from any one of them. A null ``doc_id``
    is carried along, further columns can have any name, and an empty table gives an empty mix.
    """
    if volume < 0 or min(max_epochs, block_tokens, shard_blocks) < 1:
        raise ValueError(
            "volume must not be negative, and the other numbers must be positive"
        )
    sized = materialize(_count_document_words(docs))
    sources = _compute_source_targets(sized, weights, volume, max_epochs)
    placed = materialize(
        with_start_offset(sized, "size", ["document"], within=["source"])
    )
    layout = materialize(
        salted_join(
            placed, sources, ["source"], F.struct("document", "start")
        ).withColumn("entry", F.monotonically_increasing_id())
    )
    spans = layout.filter("size > 0").selectExpr(
        "entry",
        "document",
        "source_id",
        "start",
        "size",
        f"""explode(sequence(start div {block_tokens}, (start + size - 1) div {block_tokens}))
            AS block""",
    )
    # Unwritten, the slots would look as few as the sources they come from, and be broadcast.
    slots = materialize(_sample_slots(sources, block_tokens, shard_blocks, seed))
    excerpts = spans.join(slots, ["source_id", "block"]).selectExpr(
        "*",
        f"int(greatest(block * {block_tokens} - start, 0)) AS first",
        f"int(least(block * {block_tokens} + length - start, size) - first) AS words",
    )
    return SourceMix(docs, layout, excerpts.filter("words > 0"))


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """A ``weight`` per ``source``: the pattern, repeated in code-point order with null last."""
    sources = (
        docs.select("source").distinct().withColumn("is_null", F.col("source").isNull())
    )
    turn = (F.col("place") - 1) % len(pattern)
    weight = F.lit([float(one) for one in pattern])[turn.cast("int")]
    return number_in_order(sources, "place", ["is_null", "source"]).select(
        "source", weight.alias("weight")
    )


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Each index under the pseudorandom permutation of ``range(size)`` that its key selects.

    A Feistel network permutes the next power of four, and is applied until the value is in range.
    """
    half = (np.frexp(sizes - 1)[1].astype(np.uint64) + 1) // 2
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        bits, key = half[pending], keys[pending]
        mask = (1 << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for _ in range(_FEISTEL_ROUNDS):
            key = splitmix64(key + 1)
            left, right = right, left ^ splitmix64(right ^ key) & mask
        values[pending] = left << bits | right
        pending = pending[values[pending].astype(np.int64) >= sizes[pending]]
    return values.astype(np.int64)


def _extract_matches(pattern: str) -> Column:
    return F.regexp_extract_all("row.text", F.lit(pattern), 0)


def _count_document_words(docs: DataFrame) -> DataFrame:
    def measure(chunk: pa.RecordBatch) -> Columns:
        sizes = np.diff(split_words(chunk["text"], NON_SPACE).bounds)
        return chunk["document"], chunk["source"], sizes

    texts = docs.select(
        document_key(docs, "source").alias("document"),
        F.col("source").cast("string"),
        to_utf8_bytes("text").alias("text"),
    )
    return map_text_chunks(
        texts, measure, f"document {DOCUMENT_KEY_TYPE}, source string, size bigint"
    )


def _compute_source_targets(
    sized: DataFrame, weights: DataFrame, volume: float, max_epochs: int
) -> DataFrame:
    """``source_size`` and ``target`` of each source; a level rises until the budget is spent."""
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    given = weights.groupBy(F.col("source").cast("string").alias("source")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = materialize(
        attach(sizes, given, ["source"]).selectExpr(
            "source",
            "xxhash64(source) AS source_id",
            "source_size",
            "greatest(weight, 0) AS weight",
            f"double(source_size * {max_epochs}) AS cap",
        )
    )
    level = 0.0
    while True:
        is_capped = F.col("weight") * level > F.col("cap")
        budget = volume * F.sum("source_size") - F.sum(
            F.when(is_capped, F.col("cap")).otherwise(0)
        )
        (raised,) = sources.agg(
            F.try_divide(budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()
        if raised is None or raised <= level:
            target = F.least("cap", F.col("weight") * level)
            return sources.select(
                "source", "source_id", "source_size", target.alias("target")
            )
        level = raised


def _sample_slots(
    sources: DataFrame, block_tokens: int, shard_blocks: int, seed: int
) -> DataFrame:
    """For each ``shard`` and ``slot``, the ``block`` of a source that fills it, and its ``length``.

    Each source's draws are first spread evenly over groups of shards, which then draw in parallel.
    """
    quotas = sources.filter("round(target) > 0").selectExpr(
        "source_id",
        "source_size",
        "bigint(round(target)) AS tokens",
        f"(source_size + {block_tokens - 1}) div {block_tokens} AS blocks",
        f"""tokens div source_size * blocks
            + (tokens % source_size + {block_tokens - 1}) div {block_tokens} AS draws""",
    )
    total = quotas.agg(F.sum("draws")).first()[0] or 0
    groups = 1 + total // (shard_blocks * _SHARDS_PER_GROUP)
    stocks = (
        quotas.withColumn("parts", F.least("draws", F.lit(groups)))
        .withColumn("part", F.explode(F.expr("sequence(0, parts - 1)")))
        .selectExpr(
            *quotas.columns,
            f"(part * {groups} div parts + pmod(source_id, {groups})) % {groups} AS shard_group",
            "part * draws div parts AS first_draw",
            "(part + 1) * draws div parts - first_draw AS stock",
        )
    )
    return map_groups(
        stocks,
        ["shard_group"],
        partial(
            _fill_shards,
            block_tokens=block_tokens,
            shard_blocks=shard_blocks,
            seed=seed,
        ),
        "shard bigint, slot int, source_id bigint, epoch int, block bigint, length int",
        order_by=["source_id"],
    )


def _sample_shard_counts(
    stock: np.ndarray, slots: int, random: np.random.Generator
) -> np.ndarray:
    """Multinomial counts of the sources in one shard; what a source cannot supply is drawn anew."""
    left = stock.copy()
    while missing := slots - (stock - left).sum():
        left -= np.minimum(left, random.multinomial(missing, left / left.sum()))
    return stock - left


def _fill_shards(
    stocks: pa.RecordBatch, block_tokens: int, shard_blocks: int, seed: int
) -> Iterator[Columns]:
    bounds = get_group_offsets(stocks, ["shard_group"])
    for group in map(stocks.slice, bounds, np.diff(bounds)):
        source = {name: group[name].to_numpy() for name in group.schema.names}
        number = source["shard_group"][0]
        stock = source["stock"]
        next_draw = source["first_draw"]
        random = np.random.default_rng([seed, number])
        shards = min(_SHARDS_PER_GROUP, -(-stock.sum() // shard_blocks))
        for shard in range(shards):
            counts = _sample_shard_counts(
                stock, stock.sum() // (shards - shard), random
            )
            drawn = {name: np.repeat(values, counts) for name, values in source.items()}
            epoch, block = np.divmod(expand_ranges(next_draw, counts), drawn["blocks"])
            stock = stock - counts
            next_draw = next_draw + counts

            size = drawn["source_size"]
            in_pass = np.minimum(size, drawn["tokens"] - epoch * size)
            length = np.minimum(block_tokens, in_pass - block * block_tokens)
            # A source's short last block keeps its place, so that a pass can end on any word.
            full = block < size // block_tokens
            keys = splitmix64(
                splitmix64(drawn["source_id"] ^ seed) + epoch.astype(np.uint64)
            )
            block[full] = permute(block[full], size[full] // block_tokens, keys[full])
            shard_number = np.full(len(block), number * _SHARDS_PER_GROUP + shard)
            slot = random.permutation(len(block))
            yield shard_number, slot, drawn["source_id"], epoch, block, length
