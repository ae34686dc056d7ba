"""Mix sources to target weights in fixed-size word blocks, using only Spark SQL functions.

1. Concatenate each source's documents and split them into blocks with a fixed number of words.
2. Sample the number of blocks per source for each output shard. The draws are multinomial, conditioned on their
   totals: independent draws would miss a small source's target and could exceed its epoch limit.
3. Number each source's draws consecutively across shards. In each epoch, a pseudorandom permutation maps those
   numbers to block indexes, so blocks are sampled without replacement.
4. Join the slots to the blocks on source and block index.

Planning uses word counts only. The text is shuffled just once, in ``Mixture.texts``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflake.joins import with_measured_join_hint, join_group_aggregates
from shelflake.llm.corpus import SPACE, WORD, bind_once, text_hash, texts
from shelflake.operators.ranking import running_total
from shelflake.session import materialize_to_scratch, task_slots

_SHUFFLE_ROUNDS = 40
_TICKETS_PER_ROW = 4096


@dataclass(frozen=True)
class MixingConfig:
    """Size and layout settings for a mixture.

    ``share`` is the output size as a multiple of the corpus size. ``max_epochs`` limits the passes over each source.
    """

    share: float = 1.0
    max_epochs: int = 1
    block_words: int = 1024
    shard_blocks: int = 4096
    seed: int = 0


def _source() -> Column:
    return F.col("source").cast("string").alias("source")


def _row_key(hashed_text: Column | str) -> Column:
    """Build a string join key. A struct key would be cast for the join, which would shuffle the text again."""
    return F.concat_ws(
        ":", hashed_text, F.col("doc_id").cast("long"), F.lit(""), _source()
    ).alias("key")


def _source_sort_order() -> Column:
    return F.col("source").asc_nulls_last()


def named_weights(weights: Mapping[str | None, float]) -> Column:
    """Assign weights by source name. Unlisted sources are excluded from the mixture."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return F.coalesce(*cases, F.lit(0.0))


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to the sources, sorted in code point order with nulls last."""
    weight_index = (
        F.row_number().over(Window.orderBy(_source_sort_order())) - 1
    ) % len(weights)
    return F.lit([float(weight) for weight in weights])[weight_index]


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of 0 to ``size - 1``, seeded by ``key``.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (CRYPTO 2012), which works for any size and needs no
    lookup table.
    """

    def swap_or_not(position: Column, step: Column) -> Column:
        partner = F.pmod(
            F.shiftrightunsigned(F.xxhash64(key, step), 1) - position, size
        )
        return F.when(
            F.xxhash64(key, step, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not
    )


def compute_source_targets(
    sizes: DataFrame, weight: Column, config: MixingConfig
) -> DataFrame:
    """Add ``target`` to each (source, source_size) row: the source's weighted share, capped by its epoch limit.

    Any excess is redistributed to the other sources by weight (water-filling). Sources reach their caps in order of
    cap / weight. Each gives a candidate words-per-weight level, assuming all earlier sources are capped, and the
    maximum candidate is the true level.
    """
    cap = F.expr(f"if(weight > 0, source_size * {config.max_epochs}, 0)")
    weighted = sizes.withColumn(
        "weight", F.greatest(weight.cast("double"), F.lit(0.0))
    ).withColumn("most", cap)
    all_rows = Window.partitionBy()
    fill_order = Window.orderBy(F.try_divide("most", "weight"), _source_sort_order())
    allocated = F.zeroifnull(
        F.sum("most").over(fill_order.rowsBetween(Window.unboundedPreceding, -1))
    )
    reverse_order = Window.orderBy(
        F.try_divide("most", "weight").desc(), F.col("source").desc_nulls_first()
    )
    remaining_weight = F.sum("weight").over(
        reverse_order.rowsBetween(Window.unboundedPreceding, 0)
    )
    level = F.try_divide(
        F.sum("source_size").over(all_rows) * config.share - allocated, remaining_weight
    )
    target = F.least(
        F.col("most").cast("double"), F.col("weight") * F.max("level").over(all_rows)
    )
    return weighted.withColumn("level", level).select(
        "source", "source_size", target.alias("target")
    )


def _with_quotas(targets: DataFrame, config: MixingConfig) -> DataFrame:
    """Add each source's blocks per epoch, total block quota and ticket range (one ticket per output block)."""
    length = config.block_words
    quotas = targets.selectExpr(
        "*",
        "cast(round(target) AS long) AS words",
        f"(source_size + {length - 1}) div {length} AS blocks",
        f"if(words = 0, 0, (words div source_size) * blocks + (words % source_size + {length - 1}) div {length}) quota",
    )
    offset = F.sum("quota").over(Window.orderBy(_source_sort_order())) - F.col("quota")
    return quotas.withColumns(
        {"first_ticket": offset, "tickets": F.sum("quota").over(Window.partitionBy())}
    )


def _repartition_by_key(df: DataFrame, key: str) -> DataFrame:
    """Repartition rows that each explode into thousands. Based on byte size, Spark would put them all in one task."""
    return df.repartition(task_slots(df.sparkSession), key)


def _sample_shard_counts(sources: DataFrame, config: MixingConfig) -> DataFrame:
    """Sample the block count per shard and source, drawing without replacement from the source quotas."""
    ticket_ranges = sources.filter("quota > 0").selectExpr(
        "*",
        f"explode(sequence(first_ticket, first_ticket + quota - 1, {_TICKETS_PER_ROW})) AS low",
    )
    tickets = _repartition_by_key(ticket_ranges, "low").selectExpr(
        "*",
        f"explode(sequence(low, least(low + {_TICKETS_PER_ROW}, first_ticket + quota) - 1)) AS ticket",
    )
    permuted = tickets.withColumn(
        "turn", permute_index(F.col("ticket"), F.col("tickets"), F.lit(config.seed))
    )
    shard = F.expr(f"turn div {config.shard_blocks}").alias("shard")
    return permuted.groupBy(shard, "source", "source_size", "words", "blocks").agg(
        F.count("*").alias("draws")
    )


def _assign_slots(counts: DataFrame, config: MixingConfig) -> DataFrame:
    """Return one row per output block.

    A source's partial block comes last in each epoch, and its final draw is truncated to meet its target.
    """
    length = config.block_words
    last_draw = F.sum("draws").over(Window.partitionBy("source").orderBy("shard")) - 1
    shards = _repartition_by_key(counts.withColumn("last", last_draw), "shard")
    draws = shards.selectExpr("*", "explode(sequence(last - draws + 1, last)) AS draw")
    epoch_draws = draws.selectExpr(
        "*",
        "draw div blocks AS epoch",
        "draw % blocks AS turn",
        f"source_size div {length} AS full_blocks",
    )
    permuted = permute_index(
        F.col("turn"),
        F.col("full_blocks"),
        F.xxhash64("source", "epoch", F.lit(config.seed)),
    )
    by_shard = Window.partitionBy("shard").orderBy(
        F.xxhash64("source", "draw", F.lit(config.seed)), "source", "draw"
    )
    return epoch_draws.select(
        "shard",
        (F.row_number().over(by_shard) - 1).alias("slot"),
        "source",
        "epoch",
        F.when(F.expr("turn < full_blocks"), permuted)
        .otherwise(F.col("turn"))
        .alias("block"),
        F.expr(f"least({length}, words - epoch * source_size - turn * {length})").alias(
            "block_words"
        ),
    )


def _build_pieces(
    documents: DataFrame, slots: DataFrame, config: MixingConfig
) -> DataFrame:
    length = config.block_words
    blocks = documents.filter("size > 0").selectExpr(
        "*",
        f"explode(sequence(position div {length}, (position + size - 1) div {length})) AS block",
    )
    # Force a sort-merge join. The slots grow with the corpus, but Spark estimates their size from the small counts
    # table they are exploded from and would broadcast them.
    joined = join_group_aggregates(
        blocks, slots.hint("merge"), ["source", "block"]
    ).selectExpr(
        "*",
        f"greatest(position - block * {length}, 0) AS offset",
        f"greatest(block * {length} - position, 0) AS start",
        "least(size - start, block_words - offset) AS length",
    )
    slot_cols = ["shard", "slot", "offset", "source", "epoch", "block"]
    return joined.filter("length > 0").select(
        *slot_cols, "doc_id", "start", "length", "size", "position", "text_hash"
    )


@dataclass(frozen=True)
class Mixture:
    """The sampling plan for a mixture of sources.

    ``pieces`` defines the output, ordered by shard, slot and offset: each row covers ``length`` words of document
    ``doc_id``, beginning at word ``start``. ``documents`` holds every input row with its size and position within
    its source. ``sources`` holds every source with its size and target.
    """

    documents: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return one row per input row: doc_id, size, source_size, target, taken (words sampled) and source."""
        keys = ["source", "position", "size"]
        sampled = self.pieces.groupBy(keys).agg(F.sum("length").alias("taken"))
        targets = with_measured_join_hint(
            self.sources.select("source", "source_size", "target")
        )
        joined = join_group_aggregates(
            join_group_aggregates(self.documents, sampled, keys, "left"),
            targets,
            ["source"],
        )
        return joined.selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def texts(self, docs: DataFrame) -> DataFrame:
        """Return the mixture as rows of ``docs``, with one row per document for each epoch that samples from it.

        If an epoch samples only part of a document, ``text`` holds the sampled words, each with its trailing
        whitespace, and ``n_chars`` (if present) is updated to the new length. Other columns are unchanged.
        """
        epoch_spans = self.pieces.groupBy(
            _row_key("text_hash"), "position", "epoch", "size"
        ).agg(
            (F.sum("length") < F.col("size")).alias("partial"),
            F.sort_array(F.collect_list(F.struct("start", "length"))).alias("spans"),
        )
        keyed = docs.select(_row_key(text_hash()), F.struct("*").alias("row"))
        joined = (
            keyed.repartition("key").dropDuplicates(["key"]).join(epoch_spans, "key")
        )

        def extract_spans(words: Column) -> Column:
            spans = F.transform(
                "spans",
                lambda s: F.slice(
                    words, s["start"].cast("int") + 1, s.length.cast("int")
                ),
            )
            return F.array_join(F.flatten(spans), "")

        excerpt = F.when(
            F.col("partial"),
            bind_once(
                F.regexp_extract_all("row.text", F.lit(f"{WORD}{SPACE}*"), 0),
                extract_spans,
            ),
        )
        row = F.col("row").withField("text", F.coalesce("cut", "row.text"))
        if "n_chars" in docs.columns:
            length = F.length("cut").cast(docs.schema["n_chars"].dataType)
            row = row.withField("n_chars", F.coalesce(length, "row.n_chars"))
        return (
            joined.withColumn("cut", excerpt).select(row.alias("row")).select("row.*")
        )


def mix_sources(
    docs: DataFrame, weight: Column, config: MixingConfig = MixingConfig()
) -> Mixture:
    """Plan a mixture of documents (doc_id, text, source) in which each source meets its target word count exactly.

    ``weight`` is an expression over one row per source, with the columns source and source_size: for example
    ``named_weights(...)`` or ``F.pow("source_size", 0.7)``. Null is treated as a regular source. Documents with no
    words are never sampled. Each row is a separate document, including duplicates and rows with a null doc_id.
    The same rows and seed produce the same mixture on any cluster.
    """
    word_count = F.regexp_count("text", F.lit(WORD)).cast("long").alias("size")
    doc_sizes = materialize_to_scratch(
        texts(docs, _source()).select("doc_id", "text_hash", "source", word_count)
    )
    with_offsets = running_total(doc_sizes, ["source"], ["doc_id", "text_hash"], "size")
    documents = materialize_to_scratch(
        with_offsets.selectExpr(*doc_sizes.columns, "total_before AS position")
    )
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize_to_scratch(
        _with_quotas(compute_source_targets(source_sizes, weight, config), config)
    )
    slots = _assign_slots(_sample_shard_counts(sources, config), config)
    return Mixture(documents, sources, _build_pieces(documents, slots, config))
