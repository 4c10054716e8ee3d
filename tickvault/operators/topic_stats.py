"""Record-level views of the topic that do not need a typed bar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.functions import symbols, timefmt, wire


def partition_offsets(topic: DataFrame) -> DataFrame:
    """Per topic partition: record count, offset range, gaps and send-time range."""
    agg = topic.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    gaps = F.col("last_offset") - F.col("first_offset") + F.lit(1) - F.col("records")
    return agg.select(
        "topic", "partition", "records", "first_offset", "last_offset", gaps.alias("gaps"), "first_ts", "last_ts"
    )


def hourly_key(topic: DataFrame, prefix: str = "json", ext: str = "json") -> DataFrame:
    """The hourly object key a write at each record's send time would get."""
    return topic.select("topic", "partition", "offset", timefmt.hourly_object_key(F.col("timestamp"), prefix, ext).alias("key"))


def preview_text(topic: DataFrame) -> DataFrame:
    """Key and value as untruncated UTF-8 text; nothing is parsed or filtered."""
    return topic.select(
        "topic", "partition", "offset",
        F.col("key").cast("string").alias("key_text"),
        F.col("value").cast("string").alias("value_text"),
    )


def retry_copies(topic: DataFrame) -> DataFrame:
    """Records that are byte-identical resends of an earlier record.

    Values are grouped by a SHA-256 digest plus length instead of the raw
    bytes, so the shuffle carries 40 bytes per record instead of the message.
    The group's original (smallest send time, partition, offset) comes from a
    partial aggregate; only digests seen more than once are joined back, and
    adaptive execution splits a hot digest across tasks.  Equal bytes are
    equally valid, so only the originals of repeated values are parsed.
    """
    filled = topic.where(F.col("value").isNotNull())
    content = [F.sha2(F.col("value"), 256).alias("digest"), F.length(F.col("value")).alias("nbytes")]
    staged = filled.select("topic", "partition", "offset", "timestamp", *content)
    groups = (
        staged.groupBy("digest", "nbytes")
        .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("timestamp", "partition", "offset")).alias("orig"))
        .where(F.col("n") > 1)
        .select("digest", "nbytes", "orig")
    )
    originals = filled.join(
        groups.select("orig.timestamp", "orig.partition", "orig.offset"), ["timestamp", "partition", "offset"], "left_semi"
    ).select(*content, wire.message_text(F.col("value")).alias("text"))
    objects = (
        wire.with_parsed(originals, "obj", F.col("text"), "map<string,string>")
        .where(F.col("obj").isNotNull())
        .select("digest", "nbytes")
    )
    joined = staged.join(groups.join(objects, ["digest", "nbytes"], "left_semi"), ["digest", "nbytes"])
    is_orig = (
        (F.col("timestamp") == F.col("orig.timestamp"))
        & (F.col("partition") == F.col("orig.partition"))
        & (F.col("offset") == F.col("orig.offset"))
    )
    return joined.where(~is_orig).select(
        "topic", "partition", "offset",
        F.col("orig.partition").alias("orig_partition"), F.col("orig.offset").alias("orig_offset"),
    )


def symbol_variants(topic: DataFrame) -> DataFrame:
    """Canonical symbols that the topic spells in more than one way."""
    text = topic.select(wire.message_text(F.col("value")).alias("text"))
    parsed = wire.with_wire_text(text, "bar", F.col("text"))
    raw = parsed.select(wire.string_field(F.col("bar"), F.col("text"), "symbol").alias("raw")).where(
        F.col("raw").isNotNull()
    )
    per_spelling = raw.groupBy(symbols.canonical_symbol(F.col("raw")).alias("canonical"), "raw").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_spelling.groupBy("canonical")
        .agg(F.array_sort(F.collect_list("raw")).alias("spellings"), F.sum("n").alias("records"))
        .where(F.size("spellings") >= 2)
    )


def _last_per_name(m, value_name: str):
    """Each distinct key of a map once, with the value of its last occurrence (JSON's rule).

    Objects without repeated names (nearly all) keep their entries as they
    are; only the others pay for the per-name lookup.
    """
    entries = F.map_entries(m)
    keys = F.map_keys(m)
    as_is = F.transform(entries, lambda e: F.struct(e["key"].alias("field"), e["value"].alias(value_name)))
    deduped = F.transform(
        F.array_distinct(keys),
        lambda k: F.struct(
            k.alias("field"), F.element_at(F.filter(entries, lambda e: e["key"] == k), -1)["value"].alias(value_name)
        ),
    )
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), as_is).otherwise(deduped)


def field_census(topic: DataFrame) -> DataFrame:
    """Per top-level field name of JSON-object messages: how often it occurs and with which kinds.

    A bare NaN parses as a double NaN inside the variant, a JSON string as a
    string, so the kinds are told apart exactly.  A name that repeats in one
    object counts once, with its last value.  Objects the variant parse
    rejects are read from a text parse instead, where a value counts as a
    string when its text cannot be a number, literal, object or array.
    """
    texts = topic.select(wire.message_text(F.col("value")).alias("text"))
    typed = wire.with_parsed(texts, "obj", F.col("text"), "map<string,variant>")
    fallback = F.when(F.col("obj").isNull(), wire.parse_object_text_map(F.col("text")))
    both = wire.with_computed(typed, "txt", fallback)

    def variant_kinds(e):
        kind = F.schema_of_variant(e["v"])
        return F.struct(
            e["field"].alias("field"),
            F.is_variant_null(e["v"]).alias("is_null"),
            ((kind == "DOUBLE") & F.isnan(F.try_variant_get(e["v"], "$", "double"))).alias("is_nan"),
            (kind == "STRING").alias("is_string"),
        )

    def text_kinds(e):
        return F.struct(
            e["field"].alias("field"),
            e["t"].isNull().alias("is_null"),
            F.coalesce(e["t"] == '"NaN"', F.lit(False)).alias("is_nan"),
            (e["t"].isNotNull() & ~e["t"].rlike(wire.NOT_SURELY_STRING)).alias("is_string"),
        )

    kinds = F.when(F.col("obj").isNotNull(), F.transform(_last_per_name(F.col("obj"), "v"), variant_kinds)).otherwise(
        F.transform(_last_per_name(F.col("txt"), "t"), text_kinds)
    )
    fields = both.select(F.inline(kinds))
    return fields.groupBy("field").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("is_null"), 1)).alias("null_values"),
        F.count(F.when(F.col("is_nan"), 1)).alias("nan_values"),
        F.count(F.when(F.col("is_string"), 1)).alias("string_values"),
    )


def _shaped(topic: DataFrame, text_name: str) -> DataFrame:
    """Non-null messages with ``obj`` (top-level fields when the text is one JSON object)
    and ``is_json``.

    Most messages are objects: a single wrapped map parse both proves them
    valid and yields their field names, so only the other rows pay for the
    any-value validity check.
    """
    rows = topic.where(F.col("value").isNotNull()).select(
        "topic", "partition", "offset", wire.message_text(F.col("value")).alias(text_name)
    )
    parsed = wire.with_parsed(rows, "obj", F.col(text_name), "map<string,string>")
    return wire.with_computed(
        parsed, "is_json", F.when(F.col("obj").isNotNull(), F.lit(True)).otherwise(wire.is_json_value(F.col(text_name)))
    )


def _top_type(text_name: str):
    return (
        F.when(F.col("obj").isNotNull(), F.lit("object"))
        .when(F.col("is_json"), wire.json_top_type(F.col(text_name)))
    )


def decode_any_json(topic: DataFrame) -> DataFrame:
    """Shape of every non-null message without a schema."""
    shaped = _shaped(topic, "text")
    top = _top_type("text")
    return shaped.select(
        "topic", "partition", "offset", "is_json", top.alias("top_type"),
        F.when(F.col("obj").isNotNull(), F.array_sort(F.array_distinct(F.map_keys("obj")))).alias("field_names"),
        F.when(top == "array", F.size(F.from_json(F.col("text"), "array<string>", wire.JSON_OPTIONS)).cast("bigint"))
        .alias("n_elements"),
    )


def raw_messages(topic: DataFrame) -> DataFrame:
    """Every non-null message as text with its JSON validity and top-level type."""
    shaped = _shaped(topic, "raw")
    return shaped.select("topic", "partition", "offset", "raw", "is_json", _top_type("raw").alias("top_type"))


OFFSET_BLOCK = 1 << 20


def offset_gaps(topic: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Missing offset ranges per topic partition: (gap_start, gap_end, missing).

    Offsets are cut into blocks of ``block`` consecutive values; each block's
    sorted offsets (at most ``block`` longs) are scanned for holes with array
    functions, and holes between blocks come from one summary row per block.
    No task ever holds more than one block, however large a partition is.
    """
    keyed = topic.select("topic", "partition", "offset", F.floor(F.col("offset") / F.lit(block)).alias("blk"))
    blocks = keyed.groupBy("topic", "partition", "blk").agg(
        F.array_sort(F.array_distinct(F.collect_list("offset"))).alias("offs")
    )
    n = F.size("offs")
    pairs = F.arrays_zip(F.slice("offs", 1, n - 1).alias("a"), F.slice("offs", 2, n - 1).alias("b"))
    inner = blocks.select(
        "topic", "partition",
        F.explode(F.filter(pairs, lambda p: p["b"] - p["a"] > 1)).alias("p"),
    ).select("topic", "partition", (F.col("p.a") + 1).alias("gap_start"), (F.col("p.b") - 1).alias("gap_end"))
    from pyspark.sql import Window

    bounds = blocks.select("topic", "partition", "blk", F.element_at("offs", 1).alias("lo"), F.element_at("offs", -1).alias("hi"))
    prev_hi = F.lag("hi").over(Window.partitionBy("topic", "partition").orderBy("blk"))
    between = (
        bounds.withColumn("prev_hi", prev_hi)
        .where(F.col("prev_hi").isNotNull() & (F.col("lo") - F.col("prev_hi") > 1))
        .select("topic", "partition", (F.col("prev_hi") + 1).alias("gap_start"), (F.col("lo") - 1).alias("gap_end"))
    )
    gaps = inner.unionByName(between)
    return gaps.withColumn("missing", F.col("gap_end") - F.col("gap_start") + 1)
