"""Language-agnostic text classification that predicts whether a review recommends its game."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    expr,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    when,
)

from reviewmart.plans.learning.outcomes import DEFAULT_CUTOFF
from reviewmart.schemas import ROW_NO
from reviewmart.sources.scratch import materialize_with_metrics

# Feature hashing bounds the model size regardless of the vocabulary size.
_NUM_HASH_FEATURES = 2**18
# The variance of the normal prior on each term's weight.
_WEIGHT_VARIANCE = 0.2

_WORD_OR_SYMBOL_PATTERN = r"[a-z\p{L}\p{M}\p{N}]++|\p{So}"
# Thai, Japanese kana and Chinese characters.
_UNSPACED_BIGRAM_PATTERN = (
    r"(?=([\x{0E00}-\x{0E7F}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}]{2}))"
)


def extract_terms(text_column: str) -> Column:
    """Tokenise the full text into lowercase words and emoji, plus character bigrams for scripts without spaces."""
    words = regexp_extract_all(lower(text_column), lit(_WORD_OR_SYMBOL_PATTERN), 0)
    non_ascii_text = when(
        octet_length(text_column) > length(text_column), col(text_column)
    ).otherwise("")
    return concat(
        words, regexp_extract_all(non_ascii_text, lit(_UNSPACED_BIGRAM_PATTERN), 1)
    )


def predict_verdict_from_text(
    reviews: DataFrame, cutoff: int = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on review text from before ``cutoff`` and predict the ``probability`` that each later review is positive."""
    label_sql = f"IF(timestamp_created < {cutoff}, double(recommended), NULL) AS label"
    tokenised = reviews.select(
        ROW_NO,
        "recommended",
        expr(label_sql),
        extract_terms("review_text").alias("terms"),
    )
    hashing_tf = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    )
    examples, label_stats = materialize_with_metrics(
        hashing_tf.transform(tokenised).drop("terms"),
        count=count("label"),
        mean=coalesce(avg("label"), lit(0.5)),
        varies=F.min("label") < F.max("label"),
    )
    test_set = examples.filter("label IS NULL")
    probability = lit(label_stats["mean"])
    if label_stats["varies"]:
        # Without standardisation, regularisation shrinks rare terms most, as their counts are unreliable.
        reg_param = 1 / (_WEIGHT_VARIANCE * label_stats["count"])
        classifier = LogisticRegression(
            regParam=reg_param, standardization=False, maxIter=30, tol=1e-4
        )
        test_set = classifier.fit(examples.filter("label IS NOT NULL")).transform(
            test_set
        )
        probability = vector_to_array("probability")[1]
    return test_set.select(ROW_NO, "recommended", probability.alias("probability"))
