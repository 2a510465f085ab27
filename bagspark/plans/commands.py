"""Command-level jobs: prepare a dataset, train, evaluate and the whole batch run.

Each command strings the library's operators together and writes Parquet between its
stages (tile store, bag store, model folders, predictions), so a lost executor
recomputes from the last written table and a rerun skips work already stored.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bagspark.functions import round_half_up
from bagspark.operators import bags as B
from bagspark.operators import imaging as IM
from bagspark.operators import metrics as M
from bagspark.operators import predictions as P
from bagspark.operators import scoring as SC
from bagspark.operators import splits as SP
from bagspark.operators.annotations import filter_labels, slide_labels
from bagspark.operators.slides import tile_geometry
from bagspark.operators.training import DEFAULT_BATCH, DEFAULT_EPOCHS, DEFAULT_LR, RunConfig
from bagspark.plans.pyramids import extract_tiles
from bagspark.plans.slides import MODELS_ROOT, PRETILED_ROOT, build_bag_store
from bagspark.plans.training import CLASSES, Callback, holdout_roles, labelled_slides, train_models, within_limits
from bagspark.session import is_nonempty_dataset, materialize, run_dir, side_by_side
from bagspark.sources.catalog import read_table
from bagspark.sources.predictions import write_predictions
from bagspark.sources.split_files import write_split_file
from bagspark.sources.stores import model_store, write_tile_store
from bagspark.sources.tile_files import pretiled_tiles
from bagspark.streaming.incremental import not_yet_stored

TILE_COLUMNS = ("tile_id", "preset", "slide", "tile_idx", "loc_x", "loc_y", "width", "height", "pixels")


# ---------------------------------------------------------------------------
# evaluate: score every complete stored model on a labelled cohort.


def evaluate_models(
    spark: SparkSession,
    features: DataFrame,
    labels: DataFrame,
    weights: DataFrame,
    model_files: DataFrame,
    models_root: str = MODELS_ROOT,
    out: str | None = None,
) -> DataFrame:
    """Score the complete model folders on the labelled slides, and compare them.

    ``weights`` has the tensors of each folder under its name in ``run``, as
    ``run_tensors`` and ``read_saved_weights`` give them. Predictions, attention maps and
    the comparison go to ``<out>``, the first two by model. Returns one row per complete
    folder; one without usable weights, or without a bag to score, has ``n`` 0 and null
    metrics, and does not stop the others.
    """
    out = out or run_dir(spark, "evaluate")
    folders = materialize(model_store(model_files, models_root).where("complete").select("model"), spark, "complete_models")
    stored = weights.withColumnRenamed("run", "model")
    if "arch" not in stored.columns:
        stored = stored.withColumn("arch", F.lit("attention_mil"))
    models, _ = SC.load_models(stored.join(folders, "model", "left_semi"))
    if models:
        known = slide_labels(labels).select("slide")
        bags = features.join(known, "slide", "left_semi")
        preds = materialize(SC.predict_bags(spark, bags, models, labels).where("y_true IS NOT NULL"), spark, "evaluate_predictions")
        write_predictions(preds, f"{out}/predictions.parquet", n_classes=max(len(m.classes) for m in models))
        maps = SC.attention_heatmap(SC.attention_scores(bags, models))
        maps.repartitionByRange("model", "slide").write.mode("overwrite").partitionBy("model").parquet(f"{out}/attention_maps.parquet")
        scores = M.classification_metrics(preds)
    else:
        scores = spark.createDataFrame([], "model string, n long, accuracy double, auc double, f1 double")
    table = folders.join(scores, "model", "left").select("model", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "accuracy", "auc", "f1")
    table.write.mode("overwrite").parquet(f"{out}/comparison.parquet")
    return spark.read.parquet(f"{out}/comparison.parquet")


def evaluate_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Evaluation command over the project's model folders, weights, bags and labels."""
    features, labels, weights, files = (read_table(spark, root, name) for name in ("tile_features", "cohort_labels", "run_tensors", "model_files"))
    return evaluate_models(spark, features, labels, weights, files, MODELS_ROOT, out)


# ---------------------------------------------------------------------------
# train: prepare bags, hold out validation, train k repeat models.


def prepare_training_bags(spark: SparkSession, features: DataFrame, store: str, n_in: int) -> DataFrame:
    """Write the current tiles of every valid bag of width ``n_in`` to ``store``.

    Bags with a null vector, a NaN or another width are left out and reported beside
    the store. The store is partitioned by preset and clustered by slide.
    """
    tiles, health = B.valid_bag_tiles(features, n_in)
    health.where(F.col("reason").isNotNull() | (F.col("width") != n_in)).write.mode("overwrite").parquet(
        store.rstrip("/") + ".skipped"
    )
    cols = ["tile_id", "preset", "slide", "tile_idx", "loc_x", "loc_y", "features", "extracted_at"]
    return write_tile_store(spark, tiles.select(*cols), store)


def preset_widths(bags: DataFrame) -> list[tuple[str, int]]:
    """Each resolution preset in a bag store, and how wide its vectors are."""
    return [tuple(r) for r in bags.groupBy("preset").agg(F.max(F.size("features"))).orderBy("preset").collect()]


def for_presets(spark: SparkSession, train: Callable[[tuple[str, int]], DataFrame], bags: DataFrame, callbacks: Sequence[Callback]) -> list[DataFrame]:
    """What ``train`` gives for each preset and width: side by side or, with ``callbacks``, in order."""
    found = preset_widths(bags)
    return [train(p) for p in found] if callbacks else side_by_side(spark, train, found)


def run_summary(states, preds: DataFrame, out: str) -> DataFrame:
    """Per trained model: best and stopping epoch, validation size and metrics."""
    spark = preds.sparkSession
    runs = spark.createDataFrame(
        [(s.config.name, s.best_epoch, s.stopped_at, s.valid_loss) for s in states],
        "model string, best_epoch int, stopped_at int, best_valid_loss double",
    )
    metrics = M.classification_metrics(preds)
    return runs.join(metrics, "model", "left").select(
        "model", "best_epoch", "stopped_at", "best_valid_loss",
        F.col("n").alias("n_validation"), "accuracy", "auc", "ap", "f1",
        F.concat(F.lit(out + "/"), F.col("model")).alias("path"),
    )


def repeats(spark: SparkSession, k: int, network: str, preset: str, lr: float, batch_size: int, n_slides: int) -> list[RunConfig]:
    """``k`` runs that differ in their seed, with rate and batch size within the network's limits."""
    configs = [RunConfig(f"{i:05d}-{network}-{preset}", lr, batch_size, seed=42 + i) for i in range(k)]
    return within_limits(spark, configs, n_slides, network)


def train_command(
    spark: SparkSession,
    features: DataFrame,
    labels: DataFrame,
    k: int = 3,
    classes: Sequence[str] = CLASSES,
    n_in: int = 64,
    epochs: int = DEFAULT_EPOCHS,
    out: str | None = None,
    network: str = "attention_mil",
    lr: float = DEFAULT_LR,
    batch_size: int = DEFAULT_BATCH,
    callbacks: Sequence[Callback] = (),
) -> DataFrame:
    """Prepare bags, split patients into train and validation, train ``k`` models per preset.

    The repeats share one split and differ in their seed, as ensemble members. Every
    model is saved with its validation predictions; there is no test split. A learning rate
    or batch size beyond the limits of ``plan_runs`` is replaced.
    """
    out = out or run_dir(spark, "train")
    roles = materialize(holdout_roles(labels, classes), spark, "training_roles")
    n_slides = roles.count()
    bags = prepare_training_bags(spark, features, f"{out}/bags", n_in)

    def train(preset_width: tuple[str, int]) -> DataFrame:
        preset, width = preset_width
        configs = repeats(spark, k, network, preset, lr, batch_size, n_slides)
        _, states, preds, folder = train_models(
            spark, bags, labels, configs, classes, preset, width, roles, epochs, out=f"{out}/models", network=network, callbacks=callbacks
        )
        return run_summary(states, preds, folder)

    return reduce(DataFrame.unionByName, for_presets(spark, train, bags, callbacks))


def train_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Training command over the project's tile vectors and labels: three repeats."""
    return train_command(
        spark, read_table(spark, root, "tile_features"), read_table(spark, root, "cohort_labels"), out=out
    )


def train_and_test(
    spark: SparkSession,
    bags: DataFrame,
    labels: DataFrame,
    split: DataFrame,
    k: int = 3,
    classes: Sequence[str] = CLASSES,
    epochs: int = DEFAULT_EPOCHS,
    out: str | None = None,
    network: str = "attention_mil",
    lr: float = DEFAULT_LR,
    batch_size: int = DEFAULT_BATCH,
    callbacks: Sequence[Callback] = (),
) -> DataFrame:
    """Train ``k`` models per preset and score the test slides with them and their ensemble.

    ``split`` has each slide's side: train, test and, if it draws one itself, validation.
    Test slides take no part in training or in the choice of the best epoch. A learning rate
    or batch size beyond the limits of ``plan_runs`` is replaced. Models,
    test predictions and metrics go below ``out``. Returns (preset, model, slide, y_true,
    probs); models are numbered from 0, their mean is called ``ensemble``.
    """
    out = out or run_dir(spark, "train_and_test")
    classed = labelled_slides(labels, classes).join(SP.hold_out_validation(labels, split), "slide")
    classed = materialize(classed, spark, "classed_slides")
    role = F.array(F.struct(F.lit(-1).alias("fold"), F.col("split").alias("role")))
    roles = classed.where("split <> 'test'").select("slide", "y", role.alias("roles"))
    test = classed.where("split = 'test'").select("slide", F.col("y").cast("int").alias("y_true"))
    n_slides = roles.count()

    def train(preset_width: tuple[str, int]) -> DataFrame:
        preset, width = preset_width
        configs = repeats(spark, k, network, preset, lr, batch_size, n_slides)
        trainer, states, _, _ = train_models(spark, bags, labels, configs, classes, preset, width, roles, epochs, out=f"{out}/models", network=network, callbacks=callbacks)
        scored = trainer.score_bags(bags.join(test, "slide", "left_semi"), trainer.models_for(states, use_best=True))
        number = F.substring_index("model", "-", 1).cast("int").cast("string")
        preds = materialize(scored.join(test, "slide").select(number.alias("model"), "slide", "y_true", "probs"), spark, "test_predictions")
        mean = P.ensemble_predictions(preds).select(F.lit("ensemble").alias("model"), "slide", "y_true", "probs")
        both = materialize(preds.unionByName(mean), spark, "ensemble_predictions")
        write_predictions(both, f"{out}/test_predictions/preset={preset}", n_classes=len(classes))
        M.classification_metrics(both).write.mode("overwrite").parquet(f"{out}/metrics/preset={preset}")
        return both.select(F.lit(preset).alias("preset"), "model", "slide", "y_true", "probs")

    return reduce(DataFrame.unionByName, for_presets(spark, train, bags, callbacks))


def temporal_validation_job(spark: SparkSession, root: str, start: str = "2026-02-05T00:00:00Z", out: str | None = None) -> DataFrame:
    """Do models trained on earlier patients hold for later ones, alone and as an ensemble?

    Patients received from ``start`` on are the test side of a split file, which the run
    then follows.
    """
    out = out or run_dir(spark, "temporal_validation")
    features, labels = read_table(spark, root, "tile_features"), read_table(spark, root, "cohort_labels")
    split = write_split_file(spark, SP.split_by_date(labels, start), f"{out}/split.json")
    bags = prepare_training_bags(spark, features, f"{out}/bags", n_in=64)
    return train_and_test(spark, bags, labels, split, out=out)


# ---------------------------------------------------------------------------
# prepare: labels, tiles, embeddings and one bag per slide for every preset.


def stain_target(spark: SparkSession, tiles: DataFrame, thresholds: DataFrame, path: str) -> tuple[list[float], list[float]]:
    """The colour to normalise to: that of the first ``tiles`` ever prepared, kept at ``path``."""
    if not is_nonempty_dataset(spark, path):
        mean, std = IM.stain_target(IM.with_thresholds(tiles, thresholds))
        spark.createDataFrame([(mean.tolist(), std.tolist())], "mean array<double>, std array<double>").write.parquet(path)
    return tuple(spark.read.parquet(path).first())


def prepare_dataset(
    spark: SparkSession,
    labels: DataFrame,
    headers: DataFrame,
    tile_files: DataFrame,
    tiles: DataFrame,
    pieces: DataFrame | None = None,
    images: DataFrame | None = None,
    label_filter: Sequence[str] | None = CLASSES,
    pretiled_root: str = PRETILED_ROOT,
    encoder: IM.Encoder = IM.colour_texture_encoder,
    out: str | None = None,
) -> DataFrame:
    """Turn tiles into one stored feature bag per (preset, slide).

    Labels are filtered to ``label_filter``. Tiles come from three places: ``tiles`` holds
    decoded ones; ``pieces`` holds slide images in blocks, which are cut at the presets that
    ``tiles`` lacks; ``images`` holds the files of the pretiled folders in ``tile_files``,
    which become bags of preset ``pretiled``. Folders without a labelled slide and images that
    can't be decoded are passed over. Tiles without a
    bag yet are stain-normalised on tissue pixels and embedded with ``encoder``. Their
    vectors go to ``<out>/features`` and, nested, to ``<out>/bags``; a rerun with the same
    ``out`` adds nothing and normalises new slides to the same colour. Returns one row per
    stored bag with its label and the preset's geometry.
    """
    out = out or run_dir(spark, "dataset")
    labelled = slide_labels(filter_labels(labels, list(label_filter) if label_filter else None))
    known = labelled.select("slide")
    todo = tiles.select(*TILE_COLUMNS)
    if pieces is not None:
        covered = tiles.select(*B.BAG_KEY)
        cut = extract_tiles(spark, pieces.join(known, "slide", "left_semi"), headers, f"{out}/slide_tiles", covered=covered)
        # Tiles may have come in for a pair that an earlier run cut.
        todo = todo.unionByName(not_yet_stored(cut.select(*TILE_COLUMNS), covered, B.BAG_KEY))
    if images is not None:
        loose = pretiled_tiles(tile_files, images, pretiled_root).where("pixels IS NOT NULL")
        todo = todo.unionByName(loose.withColumns({"preset": F.lit("pretiled"), "tile_id": F.xxhash64("path")}).select(*TILE_COLUMNS))
    todo, store = todo.join(known, "slide", "left_semi"), f"{out}/features"
    if is_nonempty_dataset(spark, store):
        todo = not_yet_stored(todo, spark.read.schema("preset string, slide string").parquet(store), B.BAG_KEY)
    todo = materialize(todo, spark, "prepare_tiles")
    if not todo.isEmpty():
        thresholds = materialize(IM.tissue_mask(todo), spark, "tissue_thresholds")
        target = stain_target(spark, todo, thresholds, f"{out}/stain_target")
        normalized = IM.normalize_stain(todo, thresholds, target).drop("n_tissue")
        # Writing in order reads its input twice; tiles are embedded once.
        write_tile_store(spark, materialize(IM.extract_features(normalized, encoder), spark, "embedded_tiles"), store)
    bags = build_bag_store(spark, spark.read.parquet(store), f"{out}/bags")
    geometry = tile_geometry(spark, headers).select("preset", "tile_px", "tile_um")
    return (
        bags.select("preset", "slide", "n_tiles", "width")
        .join(labelled, "slide")
        .join(F.broadcast(geometry), "preset", "left")
    )


def prepare_dataset_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Prepare bags from the project's decoded tiles, slide images, labels and tile folders."""
    names = ("cohort_labels", "slide_headers", "tile_files", "tile_pixels", "slide_blocks", "tile_images")
    return prepare_dataset(spark, *(read_table(spark, root, name) for name in names), out=out)


# ---------------------------------------------------------------------------
# run-pipeline: everything from annotations to a model comparison table.


def full_pipeline(
    spark: SparkSession,
    labels: DataFrame,
    headers: DataFrame,
    tile_files: DataFrame,
    tiles: DataFrame,
    pieces: DataFrame | None = None,
    images: DataFrame | None = None,
    split: DataFrame | None = None,
    k: int = 3,
    classes: Sequence[str] = CLASSES,
    epochs: int = DEFAULT_EPOCHS,
    on_stage: Callable[[str], None] | None = None,
    out: str | None = None,
) -> DataFrame:
    """Annotations, slides and tiles to bags, a patient split, k models per preset, test scores.

    The models train on the bags that ``prepare_dataset`` makes. Without a ``split``,
    patients are split 64/16/20 into train, validation and test. Returns the comparison
    table: metrics on the test slides for each preset's models and their ensemble.
    """
    out = out or run_dir(spark, "pipeline")
    note = on_stage or (lambda stage: None)
    prepare_dataset(spark, labels, headers, tile_files, tiles, pieces, images, classes, out=f"{out}/dataset")
    note("dataset")
    if split is None:
        split = SP.three_way_split(labels).select("slide", "split")
    train_and_test(spark, spark.read.parquet(f"{out}/dataset/features"), labels, split, k, classes, epochs, out)
    note("training")
    metrics = [round_half_up(F.col(c), 2).alias(c) for c in ("accuracy", "auc", "ap", "f1")]
    table = spark.read.parquet(f"{out}/metrics").select("preset", "model", "n", *metrics)
    table.write.mode("overwrite").parquet(f"{out}/comparison.parquet")
    note("comparison")
    return spark.read.parquet(f"{out}/comparison.parquet")


def full_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The whole batch run over the project's tables."""
    names = ("cohort_labels", "slide_headers", "tile_files", "tile_pixels", "slide_blocks", "tile_images")
    return full_pipeline(spark, *(read_table(spark, root, name) for name in names), out=out)
