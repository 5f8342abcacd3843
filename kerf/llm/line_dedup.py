"""Corpus-wide removal of exact and near-duplicate lines, using only DataFrame operations.

Near duplicates are found by a segment-partition join (Li, Deng, Wang and Feng, 2011). Each line is
split into `max_edits + 1` segments, so at least one appears unchanged in any near duplicate.
Segments are indexed by segment number and the line's length class, and each line probes the index
with the few substrings that could be an unchanged segment. Candidate generation shuffles only
hashes; a line's text is fetched once it is known to have a candidate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerf.llm.edit_distance import (
    character_parities,
    common_prefix_length,
    within_edit_distance,
)
from kerf.llm.frames import Lookup, store, unwrap_row, wrap_row

DOCUMENT = ("order", "variant")
PLACE = (*DOCUMENT, "line_no")
CONTENT = ("hash_1", "hash_2")
LAST = 2**63 - 1
CHARS_PER_EDIT = 16
# A segment's bucket is skewed if it has more blocks than the first verification round probes.
FIRST_WAVE, WAVE_GROWTH = 4, 8


def dedup_lines(
    docs: DataFrame, max_edits: int = 2, block_lines: int = 1024
) -> DataFrame:
    """Remove from `text` every line that is within `max_edits` of an earlier line in the corpus.

    Lines are split on line feeds, ordered by `doc_id` and position, and compared after trimming
    spaces, tabs and carriage returns. Matching runs against the input, so a line is removed even if
    its earlier match is also removed. Lines under 16 characters per allowed edit require an exact
    match. Blank lines are always kept. `block_lines` bounds the candidates that one task holds for
    a segment, and does not affect the result.

    Returns every row, with the deduplicated `text` and the counts `n_lines` (non-blank lines) and
    `n_removed`, which overwrite existing columns of those names. Null text stays null and has no
    lines. Null ids sort last. Different texts with the same id are ordered by hash; rows with the
    same id and text are treated as one document and get the same result.
    """
    rows = wrap_row(
        docs, order=F.coalesce("doc_id", F.lit(LAST)), variant=F.xxhash64("text")
    )
    texts = rows.select(*DOCUMENT, "row.text")
    lines = texts.select(
        *DOCUMENT, F.posexplode(_split_lines("text")).alias("line_no", "line")
    )
    lines = lines.withColumn("line", _trim_line(F.col("line"))).filter(
        F.col("line") != ""
    )
    sketches = store(_sketch_lines(lines, max_edits))
    line_counts = (
        sketches.filter("own_class")
        .groupBy(*CONTENT)
        .agg(F.min(F.struct(*PLACE)).alias("first"), F.count("*").alias("n"))
    )
    annotated = Lookup.of(line_counts.filter(F.col("n") > 1).drop("n")).join_once(
        sketches, *CONTENT, how="left"
    )
    is_exact_duplicate = F.coalesce(F.struct(*PLACE) != F.col("first"), F.lit(False))

    duplicates = annotated.filter(is_exact_duplicate).select(*PLACE)
    if max_edits:
        entries = annotated.filter(~is_exact_duplicate).select(
            *PLACE, F.inline("signatures")
        )
        duplicates = duplicates.union(
            _find_near_duplicate_lines(texts, entries, max_edits, block_lines)
        )
    duplicates_by_doc = Lookup.of(
        duplicates.groupBy(*DOCUMENT).agg(F.collect_set("line_no").alias("removed"))
    )

    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed"
    )
    deduped_text = F.array_join(
        F.transform(retained_line_nos, lambda n: F.col("lines")[n]), "\n"
    )
    return unwrap_row(
        duplicates_by_doc.join_to(rows, *DOCUMENT, how="left").withColumn(
            "lines", _split_lines("row.text")
        ),
        text=F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(
            deduped_text
        ),
        n_lines=_array_size_or_zero(
            F.filter("lines", lambda line: _trim_line(line) != "")
        ),
        n_removed=_array_size_or_zero(F.col("removed")),
    )


def _sketch_lines(lines: DataFrame, edits: int) -> DataFrame:
    """Return each line's position, content hashes and `_build_probes` signatures for equal-width segments.

    All lines in a length class use the same segment width. A line near the boundary of its
    `own_class` gets a second row with the probes for the adjacent class.
    """
    class_width = max(1, CHARS_PER_EDIT * edits // 2)
    length = F.col("length")
    length_classes = F.array_distinct(
        F.array(*(F.floor((length + n) / class_width) for n in (0, -edits, edits)))
    )
    is_own_class = F.col("nth") == 0
    width = F.col("width")
    probes = _build_probes(
        F.col("line"), F.col("class"), F.lit(0), length, width, edits, is_own_class
    )
    return (
        lines.withColumn("length", F.length("line"))
        .select("*", F.posexplode(length_classes).alias("nth", "class"))
        .withColumn(
            "width", F.floor(F.col("class") * class_width / (edits + 1)).cast("int")
        )
        .select(
            *PLACE,
            *(F.xxhash64(F.lit(name), "line").alias(name) for name in CONTENT),
            is_own_class.alias("own_class"),
            F.when(F.lit(edits > 0) & (length >= CHARS_PER_EDIT * edits), probes).alias(
                "signatures"
            ),
        )
    )


def _build_probes(
    line: Column,
    index: Column,
    start: Column,
    stop: Column,
    width: Column,
    edits: int,
    is_indexed: Column,
) -> Column:
    """Build the hashes a line uses to probe an index. Those marked `indexed` are its own segments.

    Segments are contiguous from `start`, except the last, which ends at `stop`. If segment i is the
    first unchanged segment preceded by i edits, it is shifted by at most i positions. The last
    segment needs no shift because it is anchored to the end of the line.
    """
    segment_offsets = [
        (n, shift, start + n * width + shift)
        for n in range(edits)
        for shift in range(-n, n + 1)
    ]
    entries = (
        F.struct(
            F.xxhash64(
                index, F.lit(segment_no), F.substr(line, offset + 1, width)
            ).alias("signature"),
            (is_indexed & F.lit(shift == 0)).alias("indexed"),
        )
        for segment_no, shift, offset in [*segment_offsets, (edits, 0, stop - width)]
    )
    return F.array(*entries)


def _find_near_duplicate_lines(
    texts: DataFrame, entries: DataFrame, edits: int, block_lines: int
) -> DataFrame:
    """Return the positions of distinct lines that are within the edit limit of an earlier line."""
    buckets = _find_candidate_buckets(entries, block_lines)
    candidates = (
        buckets.join_to(entries, "signature")
        .groupBy(*PLACE)
        .agg(F.collect_set(F.struct("signature", "indexed", "blocks")).alias("entries"))
    )
    line_struct = F.struct(
        F.struct(*PLACE).alias("place"), "line", "length", "parities"
    )
    entries = store(_join_line_text(texts, store(candidates))).select(
        line_struct.alias("this"), F.inline("entries")
    )
    if (max_blocks := _max_block_count(buckets)) > FIRST_WAVE:
        is_skewed = F.col("blocks") > FIRST_WAVE
        rebucketed = store(_split_skewed_buckets(entries.filter(is_skewed), edits))
        buckets = _find_candidate_buckets(rebucketed, block_lines)
        entries = entries.filter(~is_skewed).unionByName(
            buckets.join_once(rebucketed, "signature")
        )
        max_blocks = max(FIRST_WAVE, _max_block_count(buckets))
    return _with_earlier_partner(entries, edits, max_blocks)


def _find_candidate_buckets(entries: DataFrame, block_lines: int) -> Lookup:
    """Return the signatures where a probe matches another line's segment, with block counts in `blocks`."""
    buckets = entries.groupBy("signature").agg(
        F.count("*").alias("n"),
        F.ceil(F.count_if("indexed") / block_lines).alias("blocks"),
    )
    return Lookup.of(buckets.filter((F.col("n") > 1) & (F.col("blocks") > 0)).drop("n"))


def _max_block_count(buckets: Lookup) -> int:
    return buckets.rows.agg(F.max("blocks")).first()[0] or 0


def _split_skewed_buckets(entries: DataFrame, edits: int) -> DataFrame:
    """Split skewed buckets by re-segmenting the variable part of their lines.

    These lines usually share a template, whose fixed prefix and suffix are estimated against one
    example line. Any segmentation finds all pairs, so a poor estimate only affects performance.
    """
    line = F.col("this.line")
    length = F.col("this.length")
    example = F.col("example")
    examples = entries.groupBy("signature").agg(
        F.min_by(line, F.xxhash64(line)).alias("example")
    )
    template_stats = (
        Lookup.of(examples)
        .join_to(entries, "signature")
        .groupBy("signature")
        .agg(
            F.percentile_approx(common_prefix_length(line, example), 0.5, 100).alias(
                "head"
            ),
            F.percentile_approx(
                common_prefix_length(F.reverse(line), F.reverse(example)), 0.5, 100
            ).alias("tail"),
            (F.min(length) - edits - 1).alias("spare"),
        )
    )
    prefix_len = F.least("head", "spare")
    suffix_len = F.least("tail", F.col("spare") - prefix_len)
    width = 1 + F.floor((F.col("spare") - prefix_len - suffix_len) / (edits + 1)).cast(
        "int"
    )
    probes = _build_probes(
        line,
        F.col("signature"),
        prefix_len,
        length - suffix_len,
        width,
        edits,
        F.col("indexed"),
    )
    return (
        Lookup.of(template_stats)
        .join_to(entries, "signature")
        .select("this", F.inline(probes))
    )


def _with_earlier_partner(
    entries: DataFrame, edits: int, most_blocks: int
) -> DataFrame:
    """Verify candidates with a semi-join, which stops at a line's first match and emits no pairs.

    Lines that share a signature are hashed into blocks, which are probed in rounds of increasing
    size, so a line skips the remaining rounds once it matches an earlier line.
    """
    current, earlier = F.col("this"), F.col("earlier")
    salted_key = F.xxhash64("signature", F.pmod(F.xxhash64("this.place"), "blocks"))
    index = entries.filter("indexed").select(
        current.alias("earlier"), salted_key.alias("slot")
    )
    passes_prefilter = (
        (F.abs(current["length"] - earlier["length"]) <= edits)
        & (
            F.bit_count(current["parities"].bitwiseXOR(earlier["parities"]))
            <= 2 * edits
        )
        & (earlier["place"] < current["place"])
    )
    is_match = F.when(
        passes_prefilter, within_edit_distance(current["line"], earlier["line"], edits)
    )

    duplicates = entries.select("this.place").filter(F.lit(False))
    start_block = 0
    while start_block < most_blocks:
        end_block = max(FIRST_WAVE, WAVE_GROWTH * start_block)
        pending = entries.filter(F.col("blocks") > start_block).withColumn(
            "place", current["place"]
        )
        block_ids = F.sequence(
            F.lit(start_block).cast("long"), F.least(F.lit(end_block), "blocks") - 1
        )
        probes = pending.join(duplicates, "place", "left_anti").withColumn(
            "block", F.explode(block_ids)
        )
        probes = probes.select("this", F.xxhash64("signature", "block").alias("probe"))
        matched = probes.join(
            index, (F.col("probe") == F.col("slot")) & is_match, "left_semi"
        )
        duplicates = duplicates.union(store(matched.select("this.place")))
        start_block = end_block
    return duplicates.select("place.*")


def _join_line_text(texts: DataFrame, positions: DataFrame) -> DataFrame:
    """Join each line position to its text, length and character parities."""
    line_nos_by_doc = Lookup.of(
        positions.groupBy(*DOCUMENT).agg(F.collect_list("line_no").alias("wanted"))
    )
    selected_lines = F.transform(
        "wanted",
        lambda n: F.struct(
            n.alias("line_no"), _trim_line(F.col("lines")[n]).alias("line")
        ),
    )
    source_docs = line_nos_by_doc.join_to(texts, *DOCUMENT).withColumn(
        "lines", _split_lines("text")
    )
    lines = source_docs.select(*DOCUMENT, F.inline(selected_lines))
    joined = lines.dropDuplicates(list(PLACE)).join(positions, list(PLACE))
    return joined.withColumns(
        {"length": F.length("line"), "parities": character_parities(F.col("line"))}
    )


def _split_lines(text: str) -> Column:
    """Split a text column into lines. Apply this after a join so the text is shuffled only once."""
    return F.split(text, "\n")


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r"))


def _array_size_or_zero(items: Column) -> Column:
    return F.coalesce(F.array_size(items), F.lit(0)).cast("long")
