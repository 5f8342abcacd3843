"""Tests for line deduplication and edit distance against reference implementations."""

import random

import pytest
from pyspark.sql import functions as F

from kerf.llm import line_dedup
from kerf.llm.edit_distance import within_edit_distance
from kerf.llm.line_dedup import dedup_lines
from tests.llm.corpus import documents, random_text, with_conflicting_columns
from tests.support import tuples


def close(a: str, b: str, max_edits: int) -> bool:
    if max_edits < 0 or abs(len(a) - len(b)) > max_edits:
        return False
    first_diff = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), None)
    edits = ((1, 1), (1, 0), (0, 1))
    return first_diff is None or any(
        close(a[first_diff + i :], b[first_diff + j :], max_edits - 1) for i, j in edits
    )


def misspell(
    rng: random.Random, line: str, num_edits: int, alphabet: str = "xyzß😀"
) -> str:
    for _ in range(num_edits):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos] + rng.choice(["", *alphabet]) + line[pos + rng.randint(0, 1) :]
        )
    return line


def brute_force_dedup(texts: list[str], max_edits: int) -> list[tuple[int, int, str]]:
    seen, results = [], []
    for text in texts:
        lines, retained_lines = text.split("\n"), []
        for line in lines:
            stripped = line.strip(" \t\r")
            candidates = (
                other
                for other in seen
                if min(len(stripped), len(other)) >= 16 * max_edits
            )
            if not stripped or not (
                stripped in seen
                or any(close(stripped, other, max_edits) for other in candidates)
            ):
                retained_lines.append(line)
            seen.append(stripped)
        results.append(
            (
                sum(bool(line.strip(" \t\r")) for line in lines),
                len(lines) - len(retained_lines),
                "\n".join(retained_lines),
            )
        )
    return results


def test_banded_edit_distance_matches_levenshtein(spark):
    rng, limits = random.Random(1), (0, 1, 2, 3, 30)
    words = [
        "".join(rng.choices("ab😀", k=rng.choice([0, 1, 3, 8, 70])))
        for _ in range(1500)
    ]
    pairs = [
        (word, misspell(rng, word, rng.choice([0, 1, 2, 3, 5, 70]), "ab😀"))
        for word in words
    ]
    pairs = spark.createDataFrame(pairs, "a string, b string")
    result_df = pairs.select(
        F.levenshtein("a", "b"),
        *(
            within_edit_distance(pairs.a, pairs.b, limit).alias(str(limit))
            for limit in limits
        ),
    )
    for distance, *within_limits in result_df.collect():
        assert within_limits == [distance <= limit for limit in limits]


@pytest.mark.parametrize(("limit", "block_lines"), [(2, 1024), (3, 4)])
def test_matches_brute_force_with_skewed_segments(spark, limit, block_lines):
    rng = random.Random(limit)
    originals = [random_text(seed, 20)[: rng.randint(25, 80)] for seed in range(60)]
    lines = [
        misspell(rng, rng.choice(originals), rng.randint(0, 4)) for _ in range(400)
    ]
    lines += [f"{random_text(99, 9)} {rng.randrange(10**7):07}" for _ in range(80)]
    lines += ["", " ", "Yes", "Yet", "\tYes \r"] * 2
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)]
    deduped_df = dedup_lines(documents(spark, texts), limit, block_lines)
    assert [
        row[1:] for row in tuples(deduped_df, "doc_id", "n_lines", "n_removed", "text")
    ] == brute_force_dedup(texts, limit)


def test_deduplicates_templated_lines_without_all_pairs_comparison(spark, monkeypatch):
    fields = [f"{random.Random(n).getrandbits(96):024x}" for n in range(3000)]
    fields += [fields[5][:9] + "-" + fields[5][11:], fields[6] + "!"]
    texts = [f"{random_text(1, 20)} {field} {random_text(2, 10)}" for field in fields]
    texts += ["A" + texts[7][:-1], texts[8][:80].ljust(len(texts[8]), "x")]
    original_fn = line_dedup._with_earlier_partner
    recorded_sizes = []
    monkeypatch.setattr(
        line_dedup,
        "_with_earlier_partner",
        lambda *args: recorded_sizes.append(args[2]) or original_fn(*args),
    )
    deduped_df = dedup_lines(documents(spark, texts), block_lines=8)
    assert tuples(deduped_df.filter("n_removed > 0"), "doc_id") == [
        (3000,),
        (3001,),
        (3002,),
    ]
    assert recorded_sizes == [line_dedup.FIRST_WAVE]


def test_handles_edge_case_rows(spark):
    long_line = random_text(1, 30_000)
    rows = [
        (None, "a\nd"),
        (1, None),
        (2, ""),
        (3, "a\nb\na"),
        (3, "a\nb\na"),
        (4, long_line),
        (5, f"x{long_line}x\nc"),
    ]
    ids, texts = zip(*rows)
    deduped_df = dedup_lines(with_conflicting_columns(documents(spark, texts, ids)))
    assert tuples(deduped_df, "doc_id", "text", "n_lines", "n_removed", "line") == [
        (1, None, 0, 0, "mine"),
        (2, "", 0, 0, "mine"),
        *[(3, "a\nb", 3, 1, "mine")] * 2,
        (4, long_line, 1, 0, "mine"),
        (5, "c", 2, 1, "mine"),
        (None, "d", 2, 1, "mine"),
    ]


def test_zero_max_edits_removes_only_exact_duplicates(spark):
    line = random_text(1, 12)
    deduped_df = dedup_lines(
        documents(spark, [f"{line}\n{line}.\n{line}"]), max_edits=0
    )
    assert tuples(deduped_df, "text") == [(f"{line}\n{line}.",)]
