"""A learned experience level from posting text.

The rule-based level of each pool posting serves as its label. A
distributed text classifier (hashed binary term features and multinomial
logistic regression from Spark ML) learns the level from title and page
text, and then scores the postings the rules leave 'Regular', where the text
may still point to another level. Title words are separate features, since
the title is the stronger signal. The feature space is kept small (2^14
hashed terms) because every optimiser iteration aggregates one gradient of
that size per class across the cluster.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.operators.enrich import pages_for
from jobscope.operators.pages import main_page_text
from jobscope.session import stored


@dataclass(frozen=True)
class ExperienceModel:
    model: PipelineModel
    labels: list[str]


def title_terms(title) -> F.Column:
    """Title words marked as title features ('tt' + word), kept apart from the
    same words in the page text because the title is the stronger signal."""
    words = F.filter(F.split(F.lower(F.coalesce(title, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.array_join(F.transform(words, lambda w: F.concat(F.lit("tt"), w)), " ")


def labelled_texts(pool: DataFrame, pages: DataFrame) -> DataFrame:
    """``(link, experience_level, doc)`` with doc = marked title words and main page text."""
    texts = main_page_text(pages_for(pages, pool.select(F.col("link").alias("url"))))
    joined = pool.select("link", "title", "experience_level").join(
        texts.withColumnRenamed("url", "link"), "link", "left")
    return joined.select("link", "experience_level",
                         F.concat_ws(" ", title_terms(F.col("title")), F.coalesce(F.col("text"), F.lit("")))
                         .alias("doc"))


def fit_experience_model(train: DataFrame, num_features: int = 1 << 14, max_iter: int = 20,
                         reg_param: float = 0.01) -> ExperienceModel:
    """Fit tokenizer, hashed binary terms and logistic regression on labelled docs."""
    indexer = StringIndexer(inputCol="experience_level", outputCol="label", handleInvalid="skip")
    tokens = RegexTokenizer(inputCol="doc", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+", toLowercase=True)
    tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features, binary=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg_param,
                            family="multinomial")
    model = Pipeline(stages=[indexer, tokens, tf, lr]).fit(train.where(F.col("experience_level").isNotNull()))
    return ExperienceModel(model, list(model.stages[0].labels))


def score(model: ExperienceModel, docs: DataFrame) -> DataFrame:
    """Predicted level and its probability for each doc (``link``, ``doc``)."""
    features_and_classifier = PipelineModel(stages=model.model.stages[1:])
    to_name = IndexToString(inputCol="prediction", outputCol="predicted_level", labels=model.labels)
    scored = to_name.transform(features_and_classifier.transform(docs))
    prob = F.array_max(vector_to_array(F.col("probability")))
    return scored.select("link", "predicted_level", prob.alias("confidence"))


def experience_text_model(pool: DataFrame, pages: DataFrame) -> DataFrame:
    """Score the postings the rules leave 'Regular'.

    The postings are halved by a hash of their link, and each half is scored
    by a model that learned from the other one. So no posting is scored by a
    model that was told its level.
    """
    docs = stored(labelled_texts(pool, pages).withColumn("half", F.pmod(F.xxhash64("link"), F.lit(2))), "labelled-texts")
    scored = [score(fit_experience_model(docs.where(F.col("half") != half)),
                    docs.where((F.col("half") == half) & (F.col("experience_level") == "Regular")).select("link", "doc"))
              for half in (0, 1)]
    return scored[0].unionByName(scored[1]).select(
        "link", F.lit("Regular").alias("rule_level"), "predicted_level", "confidence")
