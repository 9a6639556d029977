"""Learn abusive terms in any language from documents labelled toxic or clean.

A term is either a word, or a stem followed by ``*`` that matches all longer words with that prefix. Spark counts
every term in the sample and materializes those associated with the toxic class. These candidates are then selected
greedily, in batches, until the toxic documents are covered. This excludes words that merely co-occur with abuse,
such as the other words on a heavily duplicated toxic page.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    lit,
    log,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    sort_array,
    translate,
    when,
    xxhash64,
)

from reviewmart.llm.tasks import materialize_and_clean_shuffle
from reviewmart.llm.training import balanced_sample, class_sizes

WORD = r"[\p{L}\p{M}\p{N}]+(?:'\p{L}+)?"
STEM_LENGTHS = range(3, 9)
SUFFIX_WILDCARD = "*"

_PROBABILITY_GRID = np.linspace(0.01, 0.99, 99)


def learn_terms(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_per_class: int = 10_000,
    most_terms: int = 5000,
    least_precision: float = 0.6,
) -> dict[str, float]:
    """Learn toxic terms, mapping each to the probability that one matching word makes a document toxic.

    Trains on the ``text`` of documents whose ``doc_id`` has ``toxic`` set to 0 or 1 in ``labels``. Null labels and
    ids are ignored, and conflicting labels resolve to toxic. Returns no terms unless both classes are present.

    :param sample_per_class: maximum number of training documents per class.
    :param most_terms: maximum number of candidate terms evaluated in memory at once. Does not affect the result.
    :param least_precision: minimum fraction of a term's occurrences that must be in toxic documents.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
    valid_labels = materialize_and_clean_shuffle(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
    )
    label_counts = class_sizes(valid_labels)
    sampled_labels = broadcast(
        balanced_sample(valid_labels, label_counts, "doc_id", sample_per_class)
    )
    texts = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .select("label", "text")
        .distinct()
    )
    words = regexp_extract_all(
        lower(translate(make_valid_utf8("text"), "’", "'")), lit(WORD), 0
    )
    examples = texts.select(
        "label", xxhash64("text").alias("example"), array_distinct(words).alias("words")
    )
    examples = materialize_and_clean_shuffle(examples)
    sample_counts = class_sizes(examples)
    if len(sample_counts) < 2:
        return {}
    toxic_example_ids = np.sort(
        examples.filter("label = 1").select("example").toArrow()["example"].to_numpy()
    )
    return _select_terms(
        _find_candidate_terms(examples, label_counts, sample_counts, least_precision),
        toxic_example_ids,
        most_terms,
    )


def matching_terms(word: str) -> list[str]:
    """Return the terms that match a word, from the shortest stem to the word itself."""
    return [
        *(
            word[:length] + SUFFIX_WILDCARD
            for length in STEM_LENGTHS
            if length < len(word)
        ),
        word,
    ]


def _matching_terms_sql(column: str) -> list[str]:
    """Build SQL expressions equivalent to :func:`matching_terms`, with null where the word is too short for a stem."""
    stem_template = "IF(length({0}) > {1}, left({0}, {1}) || '{2}', NULL)"
    return [
        *(
            stem_template.format(column, length, SUFFIX_WILDCARD)
            for length in STEM_LENGTHS
        ),
        column,
    ]


def _find_candidate_terms(
    examples: DataFrame, label_counts: dict, sample_counts: dict, least_precision: float
) -> DataFrame:
    """Return each predictive ``term`` with its ``precision``, weighted ``clean`` count and toxic ``examples``.

    An example is listed once per occurrence of the term.
    """
    term_exprs = _matching_terms_sql("word")
    occurrences = (
        examples.withColumn("word", explode("words"))
        .selectExpr(
            "label",
            "example",
            f"stack({len(term_exprs)}, {', '.join(term_exprs)}) AS term",
        )
        .filter("term IS NOT NULL")
    )
    counts = occurrences.groupBy("term").agg(
        F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("clean")
    )
    toxic, clean = col("toxic"), col("clean")
    toxic_fraction = sample_counts[1] / sum(sample_counts.values())
    log_likelihood_ratio = sum(
        when(count > 0, count * log(count / (toxic + clean) / expected)).otherwise(0.0)
        for count, expected in ((toxic, toxic_fraction), (clean, 1 - toxic_fraction))
    )
    # Reweight to correct for the classes' different sampling rates.
    weighted_clean = (
        clean
        * (label_counts[0] / sample_counts[0])
        / (label_counts[1] / sample_counts[1])
    )
    scored_terms = counts.withColumns(
        {
            "evidence": log_likelihood_ratio,
            "clean": weighted_clean,
            "precision": toxic / (toxic + weighted_clean + 1),
        }
    )
    is_predictive = (col("precision") >= least_precision) & (
        col("evidence") >= 1.5 * math.log(sum(sample_counts.values()))
    )
    toxic_occurrences = occurrences.filter("label = 1").join(
        materialize_and_clean_shuffle(scored_terms.filter(is_predictive)), "term"
    )
    by_term = toxic_occurrences.groupBy("term", "precision", "clean")
    return materialize_and_clean_shuffle(
        by_term.agg(sort_array(collect_list("example")).alias("examples"))
    )


def _select_terms(
    candidates: DataFrame, example_ids: np.ndarray, batch_size: int
) -> dict[str, float]:
    """Greedily select terms by support times precision, and fit a probability for each.

    A term's support is the total weight of its toxic examples. An example's weight is halved for each selected term
    it contains. Support due to chance alone grows with the log of the example count, so the minimum does too.

    Support never increases, so no term outside a batch can beat the initial rank of the batch's last term. Terms are
    selected down to that cutoff, then all candidates are re-ranked. This is equivalent to evaluating them all at once.
    """
    min_support = max(2.0, math.log(len(example_ids)) / 2)
    weights = np.ones(len(example_ids))
    clean_probs = np.ones(len(example_ids))
    selected = {}
    while batch := _top_candidates(
        candidates,
        pa.table({"example": example_ids, "weight": weights}),
        selected,
        min_support,
        batch_size,
    ):
        terms, precision, clean_counts, support = (
            batch.select(["term", "precision", "clean", "support"]).to_pydict().values()
        )
        term_idx, example_idx, counts = _count_occurrences(
            batch["examples"].combine_chunks(), example_ids
        )
        sort_keys = {
            idx: _term_sort_key(term, support[idx] * precision[idx])
            for idx, term in enumerate(terms)
        }
        is_last_batch = len(batch) < batch_size
        cutoff_key = max(sort_keys.values())
        while sort_keys and (is_last_batch or min(sort_keys.values()) <= cutoff_key):
            best = min(sort_keys, key=sort_keys.get)
            matched_examples = example_idx[term_idx == best]
            match_counts = counts[term_idx == best]
            probability = selected[terms[best]] = _fit_term_probability(
                clean_probs[matched_examples], match_counts, clean_counts[best]
            )
            clean_probs[matched_examples] *= (1 - probability) ** match_counts
            weights[matched_examples] /= 2
            support = np.bincount(term_idx, weights[example_idx], len(terms))
            remaining = [
                idx
                for idx in sort_keys
                if support[idx] >= min_support
                and not _terms_overlap(terms[idx], terms[best])
            ]
            sort_keys = {
                idx: _term_sort_key(terms[idx], support[idx] * precision[idx])
                for idx in remaining
            }
        if is_last_batch:
            break
    return selected


def _top_candidates(
    candidates: DataFrame,
    weights: pa.Table,
    selected: dict,
    min_support: float,
    limit: int,
) -> pa.Table:
    """Return the top ``limit`` eligible candidates by :func:`_term_sort_key`, with their ``support``."""
    spark = candidates.sparkSession
    term = col("term")
    selected_df = spark.createDataFrame(
        pa.table({"taken": pa.array(list(selected), pa.string())})
    )
    eligible = (
        candidates.join(
            broadcast(selected_df),
            _terms_overlap_condition("term", "taken"),
            "left_anti",
        )
        .select(
            "term", "precision", explode(array_distinct("examples")).alias("example")
        )
        .join(broadcast(spark.createDataFrame(weights)), "example")
        .groupBy("term", "precision")
        .agg(F.sum("weight").alias("support"))
        .filter(col("support") >= min_support)
    )
    ranked = eligible.orderBy(
        -col("support") * col("precision"),
        term.endswith(SUFFIX_WILDCARD),
        -F.length(term),
        term,
    )
    return candidates.join(
        broadcast(ranked.limit(limit).select("term", "support")), "term"
    ).toArrow()


def _term_sort_key(term: str, score: float) -> tuple:
    """Return a key that sorts the highest score first. Ties prefer whole words, then longer stems."""
    return -score, term.endswith(SUFFIX_WILDCARD), -len(term), term


def _count_occurrences(
    term_examples: pa.ListArray, example_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each (term, example) pair's indices into ``term_examples`` and sorted ``example_ids``, and its count."""
    pairs = term_examples.value_parent_indices().to_numpy() * len(
        example_ids
    ) + example_ids.searchsorted(term_examples.flatten().to_numpy())
    pairs, counts = np.unique(pairs, return_counts=True)
    return *np.divmod(pairs, len(example_ids)), counts


def _fit_term_probability(
    clean_probs: np.ndarray, toxic_counts: np.ndarray, clean_count: float
) -> float:
    """Fit the next term of a noisy-OR model by grid search, with prior pseudocounts of 1 toxic and 0.25 clean."""
    updated_clean_probs = clean_probs * (1 - _PROBABILITY_GRID[:, None]) ** toxic_counts
    log_posterior = (
        np.log1p(-updated_clean_probs).sum(axis=1)
        + np.log(_PROBABILITY_GRID)
        + (clean_count + 0.25) * np.log1p(-_PROBABILITY_GRID)
    )
    return float(_PROBABILITY_GRID[log_posterior.argmax()])


def _terms_overlap(term: str, other: str) -> bool:
    """Return whether any word matches both terms."""
    return term in matching_terms(other) or other in matching_terms(term)


def _terms_overlap_condition(left_col: str, right_col: str) -> Column:
    """Build a join condition for :func:`_terms_overlap`. Overlapping terms share a prefix, used as the join key."""
    left_terms = ", ".join(_matching_terms_sql(left_col))
    right_terms = ", ".join(_matching_terms_sql(right_col))
    prefix_length = STEM_LENGTHS[0]
    same_prefix = expr(
        f"left({left_col}, {prefix_length}) = left({right_col}, {prefix_length})"
    )
    return same_prefix & expr(
        f"{left_col} IN ({right_terms}) OR {right_col} IN ({left_terms})"
    )
