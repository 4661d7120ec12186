"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Near duplicates are found by a segment-partition join (Li, Deng, Wang and Feng, 2011). A line is
split into one more segment than the number of edits allowed, so a near duplicate contains one of
them unchanged, at about the same position. Each line indexes its segments by its length, and probes
the indexes for its own and the next shorter lengths with the few substrings that could match. Lines
that share a join key are candidates, verified by banded bit-parallel edit distance.

Templated lines share whole segments without being near duplicates, which produces oversized
buckets. The join is correct for any segment boundaries, so the lines of such a bucket are
resegmented where they differ and joined again.

This module uses only built-in DataFrame operations.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_repeat,
    array_size,
    array_sort,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    contains,
    count,
    count_if,
    exists,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    percentile_approx,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tripmill.llm.edit_distance import (
    MAX_EDITS,
    count_code_points,
    slice_code_points,
    code_points,
    is_within_edit_distance,
)
from tripmill.llm.frames import settle, settled, salted_lookup_join, row_as_struct
from tripmill.operators.joins import lookup_join
from tripmill.operators.sizing import materialize, repartition_if_small

NON_BLANK_PATTERN = r"[^\x20\x09-\x0D]"
BLOCK_BYTES = 1 << 20
OVERSIZED_BUCKET_BLOCKS = 4
MAX_RESEGMENT_ROUNDS = 3
SKETCH_BUCKET_THRESHOLD = 12
_MAX_LINES_PER_DOCUMENT = 1 << 31
_LINE_KEY_COLUMNS = ["line_id", "line_check"]


def remove_repeated_lines(documents: DataFrame, **options: int) -> DataFrame:
    """Remove the duplicate lines found by `repeated_lines`, preserving all columns.

    A document is dropped if it loses lines and has no non-blank ones left. `n_chars`, if present,
    is recomputed where the text changed. Null and blank texts are left unchanged.
    """
    deduplicated = remove_repeated_lines_with_stats(documents, **options)
    is_changed = col("n_exact") + col("n_near") > 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in documents.columns:
        n_chars = F.length("text").cast(documents.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_changed, n_chars).otherwise(col("row.n_chars"))
        )
    retained = deduplicated.filter(~is_changed | col("text").rlike(NON_BLANK_PATTERN))
    return retained.select(row.alias("row")).select("row.*")


def remove_repeated_lines_with_stats(documents: DataFrame, **options: int) -> DataFrame:
    """Remove duplicate lines and return one row per input row, with line counts.

    The columns are `doc_id`, `n_lines` (total lines), `n_exact` and `n_near` (lines removed as
    exact and near duplicates), the remaining `text`, and the original `row` as a struct.
    `options` are passed to `repeated_lines`.
    """
    removals = (
        repeated_lines(documents, **options)
        .groupBy("doc_id")
        .agg(
            array_sort(collect_set("line_no")).alias("numbers"),
            count_if("exact").alias("n_exact"),
            count_if(~col("exact")).alias("n_near"),
        )
    )
    rows = documents.select("doc_id", row_as_struct(documents))
    with_removals = lookup_join(rows, materialize(removals), ["doc_id"])
    lines = col("lines")
    retained_slices = zip_with(
        array_prepend("numbers", -1),
        array_append("numbers", size(lines)),
        lambda prev_no, next_no: F.slice(
            lines, prev_no + 2, greatest(next_no - prev_no - 1, lit(0))
        ),
    )
    return with_removals.withColumn("lines", _split_lines(col("row.text"))).select(
        "doc_id",
        coalesce(array_size(lines), lit(0)).cast("bigint").alias("n_lines"),
        *(coalesce(name, lit(0)).alias(name) for name in ("n_exact", "n_near")),
        coalesce(array_join(flatten(retained_slices), "\n"), "row.text").alias("text"),
        "row",
    )


@settled
def repeated_lines(
    documents: DataFrame,
    max_edits: int = 2,
    min_length: int = 24,
    block_lines: int = 256,
    one_edit_length: int = 12,
) -> DataFrame:
    """Find lines that duplicate an earlier line, as `doc_id`, zero-based `line_no` and `exact`.

    Lines are ordered by document id, then line number. A line duplicates another if they are equal
    or, when both have at least `min_length` characters, within `max_edits` insertions, deletions
    and substitutions of code points. Unrelated short lines can be that close by chance, so if
    either is shorter but both have at least `one_edit_length` characters, at most one edit is
    allowed. Lines are compared with the original input, including lines that are duplicates too.

    Text is split on line feeds. Blank lines, null texts and rows with a null id are skipped. Rows
    with the same id are treated as one document, not as duplicates of each other. Other columns are
    ignored. `block_lines` limits how many lines a task compares at once and does not affect results.
    """
    if not 0 <= max_edits <= MAX_EDITS or min_length <= max_edits:
        raise ValueError(
            f"max_edits must be from 0 to {MAX_EDITS}, and below min_length"
        )
    if one_edit_length < 2:
        raise ValueError("one_edit_length must be at least 2")
    texts = documents.select(col("doc_id").cast("bigint"), "text").dropna()
    texts = repartition_if_small(texts)
    occurrences = (
        texts.select(
            "doc_id", posexplode(_split_lines(col("text"))).alias("line_no", "line")
        )
        .filter(col("line").rlike(NON_BLANK_PATTERN))
        .withColumns({name: xxhash64(lit(name), "line") for name in _LINE_KEY_COLUMNS})
        .withColumn("place", _place())
    )
    keys = _build_line_keys(col("points"), max_edits, min_length, one_edit_length)
    # Shuffle only the hashes of each line. The text is re-read for candidates only.
    distinct_lines = settle(
        occurrences.withColumn("points", code_points("line"))
        .groupBy(*_LINE_KEY_COLUMNS, keys.alias("keys"))
        .agg(F.min("place").alias("first"), count("*").alias("copies"))
    )
    members = _join_line_text(
        settle(_find_bucket_members(distinct_lines, max_edits)), distinct_lines, texts
    )
    allowed_edits = when(F.length("line") >= min_length, max_edits).otherwise(1)
    members = members.withColumn("edits", allowed_edits)
    near_duplicates = _find_near_duplicate_lines(
        members, max_edits, block_lines
    ).withColumn("is_near", lit(True))
    duplicates = (
        distinct_lines.filter(col("copies") > 1)
        .select(*_LINE_KEY_COLUMNS, "first", lit(False).alias("is_near"))
        .unionByName(near_duplicates)
        .groupBy(*_LINE_KEY_COLUMNS, "first")
        .agg(F.max("is_near").alias("is_near"))
    )
    is_exact = col("place") > col("first")
    return (
        lookup_join(
            occurrences.drop("line"),
            materialize(duplicates),
            _LINE_KEY_COLUMNS,
            "inner",
        )
        .filter(is_exact | col("is_near"))
        .groupBy("doc_id", "line_no")
        .agg(F.max(is_exact).alias("exact"))
    )


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _place() -> Column:
    """Encode `doc_id` and `line_no` as one number, so its minimum aggregates without a sort."""
    return col("doc_id").cast("decimal(19)") * _MAX_LINES_PER_DOCUMENT + col("line_no")


def _build_line_keys(
    points: Column, max_edits: int, min_length: int, one_edit_length: int
) -> Column:
    """Build join keys for the edits a line's length allows, with `max_edits + 1` index keys first.

    A short line is split into halves, which collide less often by chance, and one key is repeated
    as padding. A line of exactly `min_length` also probes the halves of lines one character shorter.
    """
    keys = _build_segment_keys(points, max_edits, min_length)
    if not max_edits or one_edit_length >= min_length:
        return keys
    length = count_code_points(points)
    one_edit_keys = _build_segment_keys(points, 1, one_edit_length)
    return (
        when(length > min_length, keys)
        .when(length == min_length, concat(keys, one_edit_keys))
        .otherwise(concat(array_repeat(one_edit_keys[0], max_edits - 1), one_edit_keys))
    )


def _build_segment_keys(
    points: Column, max_edits: int, min_length: int, boundaries: Column | None = None
) -> Column:
    """Return a line's index keys followed by its probe keys, or null if the line is too short.

    Segments are evenly sized unless `boundaries` gives an ascending array of split offsets. At
    least one unchanged segment has no more edits than segments before it, and likewise after it.
    This bounds how far it can shift relative to either end of the line.
    """
    num_segments = max_edits + 1
    length = count_code_points(points)
    key_specs = [
        (length_diff, shift, segment)
        for length_diff in range(num_segments)
        for segment in range(num_segments)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]

    def get_boundary(indexed_length: Column, index: int) -> Column:
        if boundaries is None or index in (0, num_segments):
            return (indexed_length * index / num_segments).cast("int")
        return least(boundaries[index - 1], indexed_length)

    def build_key(length_diff: int, shift: int, segment: int) -> Column:
        indexed_length = length - length_diff
        start = get_boundary(indexed_length, segment)
        stop = get_boundary(indexed_length, segment + 1)
        return xxhash64(
            indexed_length,
            lit(segment),
            slice_code_points(points, start + shift, stop - start),
        )

    ordered_specs = sorted(key_specs, key=lambda spec: spec[:2] != (0, 0))
    return when(
        length >= min_length, array(*(build_key(*spec) for spec in ordered_specs))
    )


def _find_bucket_members(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return `key`, `line_id` and `is_segment` for every join key that matches different lines.

    The index is first reduced to one line per key, so the join yields at most one row per probe.
    """
    index = (
        lines.select(explode(F.slice("keys", 1, max_edits + 1)).alias("key"), "line_id")
        .groupBy("key")
        .agg(F.min("line_id").alias("indexed_id"))
    )
    probes = lines.select(posexplode("keys").alias("number", "key"), "line_id")
    pair_members = array(
        struct("line_id", (col("number") <= max_edits).alias("is_segment")),
        struct(col("indexed_id").alias("line_id"), lit(True).alias("is_segment")),
    )
    return (
        lookup_join(probes, index, ["key"], "inner", try_broadcast=False)
        .filter(col("line_id") != col("indexed_id"))
        .select("key", inline(pair_members))
        .groupBy("key", "line_id")
        .agg(F.max("is_segment").alias("is_segment"))
    )


def _join_line_text(
    members: DataFrame, distinct_lines: DataFrame, texts: DataFrame
) -> DataFrame:
    """Add each bucket member's first position (`first`) and the text at that position (`line`)."""
    candidates = lookup_join(
        distinct_lines, members.select("line_id").distinct(), ["line_id"], "left_semi"
    )
    line_no = pmod("first", lit(_MAX_LINES_PER_DOCUMENT)).cast("int")
    doc_id = call_function("div", col("first") - line_no, lit(_MAX_LINES_PER_DOCUMENT))
    requests = candidates.groupBy(doc_id.alias("doc_id")).agg(
        collect_list(
            struct(*_LINE_KEY_COLUMNS, "first", line_no.alias("line_no"))
        ).alias("requests")
    )
    requests_with_text = transform(
        "requests",
        lambda request: request.withField("line", get("lines", request["line_no"])),
    )
    line_texts = (
        lookup_join(texts, materialize(requests), ["doc_id"], "inner")
        .select("requests", explode(array(_split_lines(col("text")))).alias("lines"))
        .select(inline(requests_with_text))
        .filter(xxhash64(lit("line_id"), "line") == col("line_id"))
        .drop("line_no")
    )
    return settle(members.join(line_texts, "line_id"))


def _find_near_duplicate_lines(
    members: DataFrame, max_edits: int, block_lines: int
) -> DataFrame:
    """Return the lines that have an earlier near duplicate in one of their buckets.

    Every member is first compared with its bucket's earliest line. This resolves buckets of two,
    and groups of true near duplicates, in linear time. A bucket whose unresolved lines fill more
    than `OVERSIZED_BUCKET_BLOCKS` blocks is resegmented, up to `MAX_RESEGMENT_ROUNDS` times. All
    other buckets are searched block by block.
    """
    resolved_dfs, search_dfs = [], []
    for round_index in range(MAX_RESEGMENT_ROUNDS + 1):
        compared = materialize(_compare_to_bucket_leaders(members, max_edits))
        resolved_dfs.append(
            compared.filter("is_near").select(*_LINE_KEY_COLUMNS, "first")
        )
        lines = materialize(
            _filter_unresolved_buckets(
                compared, reduce(DataFrame.union, resolved_dfs), block_lines
            )
        )
        should_resegment = (col("seekers_blocks") > OVERSIZED_BUCKET_BLOCKS) & lit(
            round_index < MAX_RESEGMENT_ROUNDS
        )
        search_dfs.append(lines.filter(~should_resegment))
        oversized = lines.filter(should_resegment)
        if oversized.isEmpty():
            break
        members = _resegment_buckets(oversized, max_edits)
    block_matches = _search_blocks(reduce(DataFrame.unionByName, search_dfs), max_edits)
    return reduce(DataFrame.unionByName, resolved_dfs, block_matches)


def _compare_to_bucket_leaders(members: DataFrame, max_edits: int) -> DataFrame:
    """Compare members with their bucket's leader (its earliest line), and drop the leaders.

    Adds the bucket `size` and `is_near`, whether the member is a near duplicate of the leader.
    """
    buckets = members.groupBy("key").agg(
        F.min(struct("first", "line", "edits")).alias("leader"),
        count("*").alias("size"),
    )
    allowed_edits = least("edits", "leader.edits")
    is_near = is_within_edit_distance(
        col("points"), col("leader_points"), max_edits, allowed_edits
    )
    return (
        salted_lookup_join(members, buckets, ["key"], spread_by="line_id")
        .filter(col("first") > col("leader.first"))
        .withColumns(
            {"points": code_points("line"), "leader_points": code_points("leader.line")}
        )
        .select(*members.columns, "size", is_near.alias("is_near"))
    )


def _filter_unresolved_buckets(
    members: DataFrame, resolved: DataFrame, block_lines: int
) -> DataFrame:
    """Keep the non-leader members of buckets that still contain a line not in `resolved`.

    Adds `is_seeker` (the line is unresolved), and the number of blocks needed for the bucket's
    unresolved lines (`seekers_blocks`) and for all its lines (`targets_blocks`).
    """

    def count_blocks(condition: Column) -> Column:
        total_bytes = F.sum(when(condition, octet_length("line")))
        return ceil(
            greatest(count_if(condition) / block_lines, total_bytes / BLOCK_BYTES)
        ).cast("int")

    lines = (
        members.filter(col("size") > 2)
        .drop("is_near")
        .join(
            resolved.select(*_LINE_KEY_COLUMNS, lit(True).alias("is_near")).distinct(),
            _LINE_KEY_COLUMNS,
            "left",
        )
        .withColumn("is_seeker", col("is_near").isNull())
        .drop("is_near")
    )
    block_counts = lines.groupBy("key").agg(
        count_blocks(col("is_seeker")).alias("seekers_blocks"),
        count_blocks(lit(True)).alias("targets_blocks"),
    )
    return salted_lookup_join(
        lines, block_counts.filter("seekers_blocks > 0"), ["key"], spread_by="line_id"
    )


@settled
def _resegment_buckets(crowded: DataFrame, max_edits: int) -> DataFrame:
    """Self-join each oversized bucket again, on segments that split its lines' differences evenly.

    The boundaries are quantiles of the offsets at which equal-length lines in one sample block
    differ by more than a small shift. They affect only bucketing, not the final result.
    """
    points = col("points")
    reference = col("model")

    def differs_at(offset: Column) -> Column:
        reference_window = slice_code_points(
            reference, greatest(offset - max_edits, lit(0)), 2 * max_edits + 1
        )
        return ~contains(reference_window, slice_code_points(points, offset, 1))

    diff_offsets = F.filter(sequence(lit(0), count_code_points(points) - 1), differs_at)
    quantiles = [i / (max_edits + 1) for i in range(1, max_edits + 2)]
    boundaries = (
        crowded.filter(pmod("line_id", "targets_blocks") == 0)
        .groupBy("key", F.length("line"))
        .agg(array_sort(collect_list(code_points("line"))).alias("sample"))
        .select(
            "key", get("sample", 0).alias("model"), explode("sample").alias("points")
        )
        .select("key", explode(diff_offsets).alias("at"))
        .groupBy("key")
        .agg(percentile_approx("at", quantiles).alias("cuts"))
    )
    rekeyed = (
        lookup_join(repartition_if_small(crowded), materialize(boundaries), ["key"])
        .withColumn("points", code_points("line"))
        .withColumn("keys", _build_segment_keys(points, max_edits, 0, col("cuts")))
        .select(
            "line_id",
            transform("keys", lambda segment_key: xxhash64("key", segment_key)).alias(
                "keys"
            ),
        )
    )
    line_texts = crowded.select(*_LINE_KEY_COLUMNS, "first", "line", "edits").distinct()
    return _find_bucket_members(materialize(rekeyed), max_edits).join(
        line_texts, "line_id"
    )


def _search_blocks(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the unresolved lines that have an earlier near duplicate in the same bucket.

    Runs a block nested loop join on the output of `_filter_unresolved_buckets`. Unresolved lines
    (`seekers`) and all lines (`targets`) are packed into blocks, with one row per pair of blocks in
    a bucket. Each search within a row stops at its first match, so pairs are never materialized.
    """
    targets = lines.withColumn("points", code_points("line"))
    unresolved = targets.filter("is_seeker")

    def pack_blocks(df: DataFrame, side: str, other_side: str) -> DataFrame:
        sketch = when(
            col("size") > SKETCH_BUCKET_THRESHOLD, _bigram_parities(col("points"))
        )
        entry = struct(
            *_LINE_KEY_COLUMNS,
            "first",
            "is_segment",
            "edits",
            "points",
            sketch.alias("sketch"),
        )
        block = pmod("line_id", f"{side}_blocks").cast("int").alias(f"{side}_block")
        num_other_blocks = col(f"{other_side}_blocks")
        return (
            df.groupBy("key", num_other_blocks, block)
            .agg(collect_list(entry).alias(side))
            .withColumn(
                f"{other_side}_block", explode(sequence(lit(0), num_other_blocks - 1))
            )
        )

    def is_near_duplicate(query: Column, target: Column) -> Column:
        hamming_distance = bit_count(query["sketch"].bitwiseXOR(target["sketch"]))
        allowed_edits = least(query["edits"], target["edits"])
        return (
            coalesce(hamming_distance <= 4 * max_edits, lit(True))
            & (query["is_segment"] | target["is_segment"])
            & (target["first"] < query["first"])
            & is_within_edit_distance(
                query["points"], target["points"], max_edits, allowed_edits
            )
        )

    tiles = pack_blocks(unresolved, "seekers", "targets").join(
        pack_blocks(targets, "targets", "seekers"),
        ["key", "seekers_block", "targets_block"],
    )
    matches = F.filter(
        "seekers",
        lambda query: exists(
            "targets", lambda target: is_near_duplicate(query, target)
        ),
    )
    return tiles.select(inline(matches)).select(*_LINE_KEY_COLUMNS, "first")


def _bigram_parities(points: Column) -> Column:
    """Return a 64-bit parity sketch of a line's hashed bigrams. One edit flips at most four bits."""

    def flip_bit(parities: Column, offset: Column) -> Column:
        bit = F.hash(slice_code_points(points, offset, 2))
        return parities.bitwiseXOR(
            call_function("shiftleft", lit(1).cast("bigint"), bit)
        )

    offsets = sequence(lit(0), count_code_points(points) - 1)
    return aggregate(offsets, lit(0).cast("bigint"), flip_bit)
