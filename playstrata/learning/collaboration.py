"""Predict whether a playlist is collaborative, to impute missing or unparseable flags."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playstrata.functions.text import distinct_words
from playstrata.layers import gold, silver
from playstrata.learning.fitting import (
    MAX_ITERATIONS,
    held_slots,
    report_convergence,
    with_slot_vector,
    with_sparse_vector,
    with_term_vector,
)
from playstrata.learning.trials import ExperimentResult, is_held_out
from playstrata.operators.joins import lookup
from playstrata.operators.ranking import top_overall
from playstrata.scratch import materialize, materialize_measured

TOLERANCE = 1e-3
# Downweights a playlist's many song and artist features relative to its few text features.
# Stronger downweighting makes training much slower.
CONTENT_NORM = 4.0
PROBABILITY_DIGITS = 4
# Spark's optimiser keeps dozens of dense weight vectors on the driver, each 256 KB at this size.
JOINT_WEIGHTS = 1 << 15


def run_collaboration_experiment(
    raw_playlists: DataFrame, tracks: DataFrame, model_path: str
) -> ExperimentResult:
    """Fit a logistic regression on the train split, score every playlist, and evaluate on the test split.

    The jointly fitted weights are saved to ``model_path``, which must not exist yet. Unless the train split
    contains both classes, no model is fitted and every playlist gets the same probability.
    """
    split = (
        F.when(F.col("label").isNull(), "unlabelled")
        .when(is_held_out(), "test")
        .otherwise("train")
    )
    is_train = F.col("split") == "train"
    examples, train_stats = materialize_measured(
        build_playlist_features(raw_playlists, tracks).withColumn("split", split),
        size=F.count_if(is_train),
        positives=F.count_if(is_train & F.col("label")),
    )
    if 0 < train_stats["positives"] < train_stats["size"]:
        examples = _reduce_feature_dimensions(
            examples, is_train, train_stats["positives"] / train_stats["size"]
        )
        # Disable standardization so that regularization is strongest on rare words, which are mostly noise.
        estimator = LogisticRegression(
            maxIter=MAX_ITERATIONS,
            regParam=1 / train_stats["size"],
            standardization=False,
        )
        train_df = examples.filter(is_train).select(
            F.col("label").cast("double"), "features"
        )
        fitted_model = estimator.setTol(TOLERANCE).fit(train_df)
        report_convergence(
            "The logistic regression", fitted_model.summary.totalIterations
        )
        fitted_model.save(model_path)
        # Reload the model to drop its training summary, which Spark cannot always serialize.
        model = LogisticRegressionModel.load(model_path)
        scored = model.transform(examples).withColumn(
            "probability", vector_to_array(F.col("probability"))[1]
        )
    else:
        scored = examples.withColumn(
            "probability",
            F.lit((train_stats["positives"] + 1) / (train_stats["size"] + 2)),
        )
    predictions = materialize(
        scored.select("playlist_id", "label", "split", "probability")
    )
    return ExperimentResult(
        predictions, compute_auc(predictions.filter(F.col("split") == "test"))
    )


def build_playlist_features(raw_playlists: DataFrame, tracks: DataFrame) -> DataFrame:
    """Build the ``label`` and ``features`` columns for each playlist.

    Features cover name and description tokens, songs, artists, size and diversity, and are
    represented as an array of (``slot``, ``value``) structs, where ``slot`` is the feature index.
    """

    def collect_tokens(column: str) -> Column:
        return distinct_words(F.array_join(F.collect_set(column), " "))

    playlists = (
        silver.playlists(raw_playlists)
        .filter(F.col("playlist_id").isNotNull())
        .groupBy("playlist_id")
        .agg(
            F.bool_or("collaborative").alias("label"),
            collect_tokens("playlist_name").alias("title_words"),
            collect_tokens("description").alias("description_words"),
            F.max(F.length("description")).alias("description_length"),
        )
    )
    metrics = gold.playlist_figures(silver.entries(tracks), count_repeats=True)
    log_description_length, log_tracks, log_artists, log_albums = (
        F.log1p(F.zeroifnull(name))
        for name in (
            "description_length",
            "number_of_tracks",
            "number_of_artists",
            "number_of_albums",
        )
    )
    numeric_features = {
        "is_described": F.col("description_length").isNotNull(),
        "description_size": log_description_length,
        "size": log_tracks,
        "artist_variety": log_artists - log_tracks,
        "album_variety": log_albums - log_tracks,
    }
    text_columns = ["title_words", "description_words"]
    uri_columns = ["track_uri", "artist_uri"]
    examples = materialize(
        playlists.join(metrics, "playlist_id", "left").withColumns(numeric_features)
    )
    content = silver.entries(tracks).select("playlist_id", *uri_columns)
    content = materialize(
        lookup(content, examples.select("playlist_id"), "playlist_id", "inner")
    )
    for name in text_columns:
        examples = with_term_vector(examples, name, f"{name}_vector")
    for name in uri_columns:
        indices, size = held_slots(content, "playlist_id", name)
        examples = with_slot_vector(
            examples.join(indices, "playlist_id", "left"),
            size,
            f"{name}_vector",
            CONTENT_NORM,
        )
    examples = examples.withColumns(
        {name: F.unwrap_udt(f"{name}_vector") for name in text_columns + uri_columns}
    )

    # Concatenate manually: VectorAssembler would create a driver-side object for every feature index, even unused ones.
    indices = F.lit(list(range(len(numeric_features))))
    values = F.array([F.col(name).cast("double") for name in numeric_features])
    offset = F.lit(len(numeric_features))
    for vector in map(F.col, text_columns + uri_columns):
        shifted = F.zip_with(
            vector["indices"],
            F.array_repeat(offset, F.size(vector["indices"])),
            lambda a, b: a + b,
        )
        indices = F.concat(indices, shifted)
        values = F.concat(values, vector["values"])
        offset = offset + vector["size"]
    features = F.arrays_zip(indices, values).cast(
        "array<struct<slot: int, value: double>>"
    )
    return examples.select("playlist_id", "label", features.alias("features"))


def _reduce_feature_dimensions(
    examples: DataFrame, is_train: Column, base_rate: float
) -> DataFrame:
    """Convert ``features`` to sparse vectors of bounded dimension and materialize the examples.

    The ``JOINT_WEIGHTS`` most frequent features in the train split each keep their own dimension. Weights for
    the rest are estimated on the executors with one Newton step from the base rate, using the regression's L2
    penalty, and index 0 holds their weighted sum per playlist. The sum excludes the playlist's own label
    (leave-one-out), so the regression can learn its coefficient without target leakage.
    """
    residual = F.when(is_train, F.col("label").cast("double") - base_rate).alias(
        "residual"
    )
    exploded = examples.select("playlist_id", residual, F.inline("features"))
    gradient = F.col("value") * F.col("residual")
    hessian = F.when(
        F.col("residual").isNotNull(), F.pow("value", 2) * base_rate * (1 - base_rate)
    )
    agg_exprs = (
        F.count("*").alias("holders"),
        F.sum(gradient).alias("pull"),
        F.sum(hessian).alias("curvature"),
    )
    feature_stats = materialize(exploded.dropna().groupBy("slot").agg(*agg_exprs))
    top_features = top_overall(
        feature_stats, [F.desc("holders"), "slot"], JOINT_WEIGHTS
    ).select("slot", "rank")
    index_map, index_stats = materialize_measured(
        top_features.toDF("slot", "place"), size=F.count("*")
    )

    indexed = exploded.join(F.broadcast(index_map), "slot", "left")
    weight = (F.col("pull") - F.zeroifnull(gradient)) / (
        F.col("curvature") - F.zeroifnull(hessian) + 1
    )
    rare_features = lookup(
        indexed.filter(F.col("place").isNull()), feature_stats, "slot", "inner"
    )
    pooled = rare_features.groupBy("playlist_id").agg(
        F.lit(0), F.sum(F.col("value") * weight)
    )
    elements = indexed.select("playlist_id", "place", "value").dropna().union(pooled)
    grouped = elements.groupBy("playlist_id").agg(
        F.sort_array(F.collect_list(F.struct("place", "value"))).alias("cells")
    )
    joined = examples.drop("features").join(grouped, "playlist_id")
    vectors = with_sparse_vector(
        joined,
        "features",
        index_stats["size"] + 1,
        F.col("cells.place"),
        F.col("cells.value"),
    )
    return materialize(vectors.drop("cells"))


def compute_auc(predictions: DataFrame) -> DataFrame:
    """Return one row with the class counts and ROC AUC.

    ``auc`` is the probability that a positive example outscores a negative one, with ties counting as half.
    Scores are first rounded to four decimal places, so the single-partition window sorts at most 10,001 rows.
    """
    score_bins = predictions.groupBy(
        F.round("probability", PROBABILITY_DIGITS).alias("level")
    ).agg(
        F.count_if("label").alias("trues"), F.count_if(~F.col("label")).alias("falses")
    )
    negatives_below = (
        F.sum("falses").over(Window.orderBy("level")) - F.col("falses") / 2
    )
    return score_bins.withColumn("wins", F.col("trues") * negatives_below).agg(
        F.zeroifnull(F.sum("trues")).alias("n_true"),
        F.zeroifnull(F.sum("falses")).alias("n_false"),
        F.try_divide(
            F.try_divide(F.sum("wins"), F.sum("trues")), F.sum("falses")
        ).alias("auc"),
    )
