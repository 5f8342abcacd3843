"""Lexicon-based toxicity scoring with fuzzy matching that distinguishes using a term from mentioning it.

Every word that matches a term is evidence of toxicity. Its weight depends on the term and the
edit distance, and is scaled by context: a term is down-weighted if it is quoted, or appears in
reported speech without addressing anyone. Weights are summed as log odds within overlapping passages,
and a document gets its maximum passage score. One direct insult therefore flags a text of any
length, while milder terms must co-occur. Terms and weights are learned from labels.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerf.llm.arrays import (
    run_start_mask,
    expand_ranges,
    counts_to_offsets,
    split_batches,
    split_words,
    text_slices,
)
from kerf.llm.frames import (
    Lookup,
    configure_arrow_batch_size,
    store,
    unwrap_row,
    wrap_row,
)
from kerf.llm.lexicon import MAX_EDITS, MAX_TERM_CHARS, STEM_MARKER, LexiconTrie
from kerf.llm.minhash import MinHashConfig

# Common English insults, treated as toxic unless the labels indicate otherwise.
SEED_TERMS = (
    "asshole",
    "bastard",
    "cretin",
    "dumbass",
    "halfwit",
    "idiot",
    "imbecile",
    "jackass",
    "moron",
    "scumbag",
)
# Reported-speech cues and second-person words in English, French, German and Spanish.
REPORTING_WORDS = (
    "called",
    "quoted",
    "said",
    "slur",
    "term",
    "word",
    "wrote",
    "appelé",
    "insulte",
    "terme",
    "traité",
    "begriff",
    "nannte",
    "sagte",
    "wort",
    "dijo",
    "insulto",
    "llamó",
    "palabra",
)
SECOND_PERSON_WORDS = (
    "you",
    "your",
    "toi",
    "tu",
    "vous",
    "dich",
    "du",
    "eres",
    "tú",
    "usted",
)
QUOTE, LINE_END = '"', "¶"
CONTEXT_WORDS, QUOTED_WORDS = 4, 24
QUOTED, REPORTED = 0.15, 0.3
# Passage stride in words (a passage spans two strides), and the cap on a word's count per passage.
PASSAGE_STEP, MAX_USES = 128, 3

STEM_LENGTHS = range(4, 9)
SEED_WEIGHT, KEPT_PER_EDIT = 8.0, 0.8
MIN_BASE, MAX_BASE = 0.01, 0.49
MIN_ODDS_RATIO = 4
MIN_EVIDENCE = 4.0
MIN_WEIGHT = 0.1
# L1 penalty on the weights of learned terms, and L2 penalty on deviation from the prior weights.
ENTRY_COST, RIDGE = 2.0, 0.1
FIT_STEPS = 300
LABELLED_HITS_SCHEMA = (
    "doc long, toxic boolean, passage long, word string, term long, amount double"
)


class TermHits(NamedTuple):
    """Term matches for each distinct word in a passage. `amount` is the multiplier on the term's weight."""

    row: np.ndarray
    passage: np.ndarray
    word: pa.Array
    term: np.ndarray
    amount: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted lexicon for toxicity scoring.

    Attributes:
        terms: Lowercase words, and stems marked by a trailing hyphen.
        weights: Log odds that one direct use of each term adds to its passage.
        harmless: Allowlist of words that resemble a term but never match.
        base: Score of a text with no matches.
    """

    terms: Sequence[str]
    weights: np.ndarray
    harmless: Sequence[str] = ()
    base: float = MIN_BASE

    @classmethod
    def of_terms(cls, terms: Sequence[str] = SEED_TERMS) -> ToxicityModel:
        """Build a model that gives every term the seed weight, for use without labels."""
        return cls(terms, np.full(len(terms), SEED_WEIGHT))

    @cached_property
    def _trie(self) -> LexiconTrie:
        return LexiconTrie(self.terms)

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the toxicity score of each text, the maximum over its passages."""
        max_evidence = np.zeros(len(texts))
        for text_slice in text_slices(texts):
            hits = self.hits(texts[text_slice])
            is_new_passage = run_start_mask(hits.row) | run_start_mask(hits.passage)
            evidence = np.bincount(
                np.cumsum(is_new_passage) - 1, self.weights[hits.term] * hits.amount
            )
            np.maximum.at(max_evidence[text_slice], hits.row[is_new_passage], evidence)
        return pa.array(_predict_probability(self.base, max_evidence))

    def hits(self, texts: pa.Array) -> TermHits:
        """Match every word against the lexicon. A word that is itself a term gets no fuzzy matches."""
        vocabulary, word_ids, row_ids = _tokenize(texts)
        matches = self._trie.match(vocabulary)
        is_stem = np.array([term.endswith(STEM_MARKER) for term in self.terms], bool)
        exact_word_ids = matches[0, (matches[2] == 0) & ~is_stem[matches[1]]]
        is_ignored = _is_in(vocabulary, self.harmless)[matches[0]]
        is_ignored |= np.isin(matches[0], exact_word_ids) & (matches[2] > 0)
        matched_ids, term_ids, edits = matches[:, ~is_ignored]

        match_counts = np.bincount(matched_ids, minlength=len(vocabulary))
        positions = np.flatnonzero(match_counts[word_ids])
        context_weights = _context_scores(vocabulary, word_ids, row_ids, positions)
        row, passage, word, uses = _count_uses_by_passage(
            word_ids, row_ids, positions, context_weights
        )
        use_idx = np.repeat(np.arange(len(word)), match_counts[word])
        match_idx = expand_ranges(
            counts_to_offsets(match_counts)[word], match_counts[word]
        )
        amount = uses[use_idx] * KEPT_PER_EDIT ** edits[match_idx]
        return TermHits(
            row[use_idx],
            passage[use_idx],
            vocabulary.take(matched_ids[match_idx]),
            term_ids[match_idx],
            amount,
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 if the score is at least 0.5, else 0) without a shuffle.

    Only `text` is read, and it is not truncated. Null or empty text gets the model's base score, and
    duplicate rows get equal scores. Existing `score` and `predicted` columns are replaced.
    """
    configure_arrow_batch_size(docs.sparkSession)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return model.scores(texts)

    scored_docs = wrap_row(docs, score=score("text"))
    return unwrap_row(
        scored_docs, score=F.col("score"), predicted=(F.col("score") >= 0.5).cast("int")
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Drop rows predicted to be toxic, leaving all columns unchanged."""
    return unwrap_row(
        score_toxicity(wrap_row(docs, text=F.col("text")), model).filter(
            F.col("predicted") == 0
        )
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Sequence[str] = SEED_TERMS,
    max_documents: int = 20_000,
    max_terms: int = 2_000,
) -> ToxicityModel:
    """Fit a model on the `text` of documents whose `doc_id` has a `toxic` label of 0 or 1.

    At most `max_documents` labelled ids are sampled by hash, and near-duplicates among them count
    once. The `max_terms` words and stems most associated with the label are added to the seed terms.
    A sparse logistic regression then fits their weights, and low-weight terms are dropped.

    Null ids, labels and texts are skipped. An id with both labels is treated as toxic. If there are
    no labels, the model falls back to the seed terms.
    """
    configure_arrow_batch_size(docs.sparkSession)
    sample = _sample_labelled_docs(docs, labels, max_documents)
    num_docs, num_toxic = sample.agg(F.count("*"), F.count_if("toxic")).first()
    if not 0 < num_toxic < num_docs:
        return ToxicityModel.of_terms(seed_terms)

    learned_terms = _find_associated_terms(sample, num_toxic / num_docs, max_terms)
    initial_model = ToxicityModel.of_terms(
        list(dict.fromkeys([*seed_terms, *learned_terms]))
    )

    def extract_hits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            hits = initial_model.hits(batch["text"])
            doc_columns = {
                name: batch[name].take(hits.row) for name in ("doc", "toxic")
            }
            yield pa.record_batch(doc_columns | hits._asdict()).drop_columns("row")

    hits = sample.mapInArrow(extract_hits, LABELLED_HITS_SCHEMA)
    return _fit_weights(
        initial_model, len(set(seed_terms)), hits.toArrow(), num_docs, num_toxic
    )


def _sample_labelled_docs(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample labelled documents as (doc, toxic, text), keeping one per label and near-duplicate cluster."""
    valid_labels = labels.filter(F.col("toxic").isin(0, 1) & F.isnotnull("doc_id"))
    doc_labels = valid_labels.groupBy("doc_id").agg(
        (F.max("toxic") == 1).alias("toxic")
    )
    sampled_labels = Lookup.of(
        doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    )
    texts = sampled_labels.join_to(
        docs.select("doc_id", "text").filter(F.isnotnull("text")), "doc_id"
    )
    dedup_key = F.xxhash64(F.arrow_udf(_min_shingle_hash, "long")("text"), "toxic")
    return store(
        texts.groupBy(dedup_key.alias("doc"), "toxic").agg(F.min("text").alias("text"))
    )


def _find_associated_terms(
    sample: DataFrame, toxic_rate: float, limit: int
) -> list[str]:
    """Return the words and stems overrepresented in toxic documents, ranked by likelihood ratio."""
    counts = sample.mapInArrow(
        _count_terms, "term string, toxic long, clean long, toxic_documents long"
    )
    counts = counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in counts.columns[1:])
    )
    toxic, clean = F.col("toxic"), F.col("clean")

    def log_likelihood_ratio(count: Column, expected_rate: float) -> Column:
        return F.when(
            count > 0, count * F.log(count / (expected_rate * (toxic + clean)))
        ).otherwise(0)

    llr = log_likelihood_ratio(toxic, toxic_rate) + log_likelihood_ratio(
        clean, 1 - toxic_rate
    )
    meets_odds_ratio = toxic * (1 - toxic_rate) >= MIN_ODDS_RATIO * clean * toxic_rate
    is_associated = (
        meets_odds_ratio & (F.col("toxic_documents") > 1) & (llr >= MIN_EVIDENCE)
    )
    return [
        row.term
        for row in counts.filter(is_associated)
        .orderBy(llr.desc(), "term")
        .limit(limit)
        .collect()
    ]


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each word and stem in the toxic and clean documents of each batch.

    Within a document, a word counts once and a stem counts once per word form, up to `MAX_USES`.
    """
    for batch in split_batches(batches, "text"):
        vocabulary, word_ids, row_ids = _tokenize(batch["text"])
        word_ids, row_ids, _ = _count_distinct_pairs(word_ids, row_ids, len(batch))
        is_toxic, lengths = (
            batch["toxic"].to_numpy(False),
            pc.utf8_length(vocabulary).to_numpy(),
        )
        forms = [(vocabulary, (lengths > 1) & (lengths <= MAX_TERM_CHARS), "")]
        forms += [
            (pc.utf8_slice_codeunits(vocabulary, 0, n), lengths >= n, STEM_MARKER)
            for n in STEM_LENGTHS
        ]
        for candidates, is_eligible, suffix in forms:
            terms = pc.dictionary_encode(candidates)
            mask = is_eligible[word_ids]
            term_ids = terms.indices.to_numpy()[word_ids[mask]]
            term, row, variant_counts = _count_distinct_pairs(
                term_ids, row_ids[mask], len(batch)
            )
            uses = np.minimum(variant_counts, MAX_USES)
            toxic = is_toxic[row]
            term_strings = pc.binary_join_element_wise(
                terms.dictionary.cast(pa.string()), suffix, ""
            )
            counts = {
                "toxic": uses * toxic,
                "clean": uses * ~toxic,
                "toxic_documents": 1 * toxic,
            }
            starts = np.flatnonzero(run_start_mask(term))
            totals = {
                name: np.add.reduceat(values, starts) for name, values in counts.items()
            }
            yield pa.record_batch({"term": term_strings.take(term[starts])} | totals)


def _count_distinct_pairs(
    item_ids: np.ndarray, row_ids: np.ndarray, num_rows: int
) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct (item, row) pairs and their counts. Row ids must be below `num_rows`."""
    pairs, counts = np.unique(
        item_ids.astype(np.int64) * num_rows + row_ids, return_counts=True
    )
    return *np.divmod(pairs, num_rows), counts


def _fit_weights(
    model: ToxicityModel, num_seeds: int, hits: pa.Table, num_docs: int, num_toxic: int
) -> ToxicityModel:
    """Select terms with an L1 penalty, then refit their weights without it (a relaxed lasso)."""
    hits = hits.sort_by(
        [(name, "ascending") for name in ("doc", "passage", "word", "term")]
    )
    allowlist = _find_false_positive_words(hits, model.terms)
    hits = hits.filter(~_is_in(hits["word"], allowlist))
    hits = hits.filter(
        ~np.isin(hits["term"], _find_redundant_stems(hits, model.terms, num_seeds))
    )
    is_seed = np.arange(len(model.terms)) < num_seeds
    prior = SEED_WEIGHT * is_seed
    weights, _ = _fit_regression(
        hits, prior, ENTRY_COST * ~is_seed, num_docs, num_toxic
    )
    selected_ids = np.flatnonzero(weights >= MIN_WEIGHT)
    weights, base = _fit_regression(
        hits.filter(np.isin(hits["term"], selected_ids)), prior, 0, num_docs, num_toxic
    )
    return ToxicityModel(
        [model.terms[i] for i in selected_ids], weights[selected_ids], allowlist, base
    )


def _fit_regression(
    hits: pa.Table,
    prior: np.ndarray,
    l1_penalty: np.ndarray | float,
    num_docs: int,
    num_toxic: int,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and the base score, using AdaGrad on each document's top-scoring passage."""
    term_ids = hits["term"].to_numpy()
    amount = hits["amount"].to_numpy()
    is_new_doc = run_start_mask(hits["doc"].to_numpy())
    is_new_passage = is_new_doc | run_start_mask(hits["passage"].to_numpy())
    passage_ids = np.cumsum(is_new_passage) - 1
    doc_ids = (np.cumsum(is_new_doc) - 1)[is_new_passage]
    labels = hits["toxic"].to_numpy()[is_new_doc]
    weights = prior.copy()
    squared_grad_sum = np.ones(len(prior))
    base = MIN_BASE
    for _ in range(FIT_STEPS):
        evidence = np.bincount(passage_ids, weights[term_ids] * amount)
        max_evidence = np.zeros(len(labels))
        np.maximum.at(max_evidence, doc_ids, evidence)
        probabilities = _predict_probability(base, max_evidence)
        is_top_passage = evidence == max_evidence[doc_ids]
        errors = (
            is_top_passage
            * ((probabilities - labels) / np.bincount(doc_ids, is_top_passage))[doc_ids]
        )
        grad = (
            np.bincount(term_ids, errors[passage_ids] * amount, len(prior))
            + l1_penalty
            + RIDGE * (weights - prior)
        )
        squared_grad_sum += grad**2
        weights = np.maximum(weights - 2 * grad / np.sqrt(squared_grad_sum), 0)
        num_unmatched_toxic = num_toxic - labels[max_evidence > 0].sum()
        base = float(
            np.clip(
                num_unmatched_toxic / (num_docs - (max_evidence > 0).sum() + 1),
                MIN_BASE,
                MAX_BASE,
            )
        )
    return weights, base


def _predict_probability(base: float, evidence: np.ndarray) -> np.ndarray:
    """Return the probability after adding `evidence` to the log odds of the base score."""
    return base / (1 + (1 - base) * np.expm1(-evidence))


def _find_false_positive_words(hits: pa.Table, terms: Sequence[str]) -> list[str]:
    """Return the matched words that are not terms themselves and occur mostly in clean documents."""
    word_docs = hits.group_by(["word", "toxic", "doc"]).aggregate([])
    doc_counts = Counter(
        zip(word_docs["word"].to_pylist(), word_docs["toxic"].to_pylist())
    )
    clean_words = {
        word
        for word, _ in doc_counts
        if doc_counts[word, False] >= max(2, 2 * doc_counts[word, True])
    }
    return sorted(clean_words - set(terms))


def _find_redundant_stems(
    hits: pa.Table, terms: Sequence[str], num_seeds: int
) -> list[int]:
    """Return the ids of learned stems that mostly match one word, or match the same words as a longer stem.

    Such stems would absorb part of the word's weight, lowering the score of its misspellings.
    """
    words_by_stem: dict[int, Counter] = defaultdict(Counter)
    for term_id, word in zip(hits["term"].to_pylist(), hits["word"].to_pylist()):
        if term_id >= num_seeds and terms[term_id].endswith(STEM_MARKER):
            words_by_stem[term_id][word] += 1
    diverse_stems = [
        i
        for i, counts in words_by_stem.items()
        if 3 * max(counts.values()) <= 2 * counts.total()
    ]
    longest_stems = {
        frozenset(words_by_stem[i]): i
        for i in sorted(diverse_stems, key=lambda i: len(terms[i]))
    }
    return sorted(words_by_stem.keys() - longest_stems.values())


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts into lowercase words, quotation marks and line ends, keeping masking characters like *."""
    texts = pc.replace_substring_regex(pc.utf8_lower(texts), '["“”„«»]', f" {QUOTE} ")
    texts = pc.replace_substring_regex(texts, r'[^\p{L}\p{M}\p{N}"*@$ \n]+', " ")
    return split_words(pc.replace_substring(texts, "\n", f" {LINE_END} "))


def _context_scores(
    vocabulary: pa.Array,
    word_ids: np.ndarray,
    row_ids: np.ndarray,
    positions: np.ndarray,
) -> np.ndarray:
    """Return the context weight of each word at `positions`, based on nearby tokens on the same line."""

    def find_positions(tokens: Sequence[str]) -> np.ndarray:
        return np.flatnonzero(_is_in(vocabulary, tokens)[word_ids])

    line_starts = np.append(
        np.union1d(find_positions([LINE_END]), np.flatnonzero(run_start_mask(row_ids))),
        len(word_ids),
    )
    line = np.searchsorted(line_starts, positions, "right")

    def count_nearby(cue_positions: np.ndarray, before: int, after: int) -> np.ndarray:
        start = np.maximum(positions - before, line_starts[line - 1])
        stop = np.minimum(positions + after + 1, line_starts[line])
        return np.searchsorted(cue_positions, stop) - np.searchsorted(
            cue_positions, start
        )

    quotes = find_positions([QUOTE])
    has_open_quote = (count_nearby(quotes, len(word_ids), 0) % 2 == 1) & (
        count_nearby(quotes, QUOTED_WORDS, 0) > 0
    )
    is_quoted = has_open_quote & (count_nearby(quotes, 0, QUOTED_WORDS) > 0)
    is_reported = (
        count_nearby(find_positions(REPORTING_WORDS), CONTEXT_WORDS, CONTEXT_WORDS) > 0
    )
    has_second_person = (
        count_nearby(find_positions(SECOND_PERSON_WORDS), CONTEXT_WORDS, CONTEXT_WORDS)
        > 0
    )
    return np.select(
        [is_quoted, is_reported & ~has_second_person], [QUOTED, REPORTED], 1.0
    )


def _count_uses_by_passage(
    word_ids: np.ndarray,
    row_ids: np.ndarray,
    positions: np.ndarray,
    context_weights: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return sorted (row, passage, word, uses) for the words at `positions`. Mentions do not accumulate."""
    step = (positions - np.searchsorted(row_ids, row_ids[positions])) // PASSAGE_STEP
    hit_idx = np.append(np.arange(len(positions)), np.flatnonzero(step))
    keys = np.stack(
        (
            row_ids[positions[hit_idx]],
            np.append(step, step[step > 0] - 1),
            word_ids[positions[hit_idx]],
        )
    )
    order = np.lexsort(keys[::-1])
    keys = keys[:, order]
    context_weights = context_weights[hit_idx[order]]
    starts = np.flatnonzero(
        run_start_mask(keys[0]) | run_start_mask(keys[1]) | run_start_mask(keys[2])
    )
    direct_uses = np.minimum(
        np.add.reduceat(np.floor(context_weights), starts), MAX_USES
    )
    return *keys[:, starts], np.maximum(
        direct_uses, np.maximum.reduceat(context_weights, starts)
    )


def _is_in(words: pa.Array | pa.ChunkedArray, value_set: Sequence[str]) -> np.ndarray:
    return pc.is_in(words, pa.array(value_set, words.type)).to_numpy(
        zero_copy_only=False
    )


def _min_shingle_hash(texts: pa.Array) -> pa.Array:
    """Return each text's minimum shingle hash, which near-duplicates are likely to share."""
    shingle_sets = (
        hashes
        for text_slice in text_slices(texts)
        for hashes in MinHashConfig().shingle_sets(texts[text_slice])
    )
    return pa.array(
        np.array([hashes[:1].sum() for hashes in shingle_sets], np.uint64).view(
            np.int64
        )
    )
