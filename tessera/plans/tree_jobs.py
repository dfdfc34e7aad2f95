"""Tree-model jobs over the feature-line datasets and the grey digit images.

Every complete dataset (train, valid and test files present) is fitted on its
own; fits of different datasets and grid points run concurrently.  Jobs take
``(spark, root)`` and return DataFrames of predictions or scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.evaluation.metrics import f1_weighted, metrics_report
from tessera.operators import trees
from tessera.operators.forests import Boosting, Search, Trees
from tessera.sources.features import labelled_features
from tessera.sources.tables import read_table


#: Features of a line.
WIDTH = 80


class FeatureDatasets:
    """Valid lines of the complete datasets, cached once, split per dataset."""

    def __init__(self, spark: SparkSession, root: str):
        self.rows = trees.with_classes(labelled_features(read_table(spark, root, "feature_lines")), 2).persist()
        self.names = sorted(r.dataset for r in self.rows.select("dataset").distinct().collect())

    def part(self, dataset: str, *splits: str) -> DataFrame:
        return self.rows.where((F.col("dataset") == dataset) & F.col("split").isin(*splits))

    def has_train(self, dataset: str) -> bool:
        return self.part(dataset, "train").limit(1).count() > 0


def _empty_predictions(spark) -> DataFrame:
    return spark.createDataFrame([], "line_id bigint, dataset string, prediction int")


def setting(family: str, p: dict) -> Trees | Boosting:
    """What the grower needs to know of one grid point."""
    if family == "gradient_boosting":
        return Boosting(p["n"], p["rate"], p["max_depth"])
    if family == "bagging":
        return Trees(p["n"], samples=p["max_samples"], tree_features=p["max_features"])
    if family == "random_forest":
        return Trees(p["n"], max_depth=trees.depth(p["max_depth"]), samples=1.0, split_features=p["max_features"])
    return Trees(impurity=p["impurity"], max_depth=trees.depth(p["max_depth"]), random_cuts=p["splitter"] == "random")


def _predict_each(spark, data: FeatureDatasets, family: str, params: dict) -> DataFrame:
    def one(name):
        if not data.has_train(name):
            return None
        model = Search.fit(data.part(name, "train"), [setting(family, params)], WIDTH)
        return model.predict(data.part(name, "test")).select("line_id", F.lit(name).alias("dataset"), "prediction")

    parts = [p for p in trees.parallel([lambda n=n: one(n) for n in data.names]) if p is not None]
    out = _empty_predictions(spark)
    for p in parts:
        out = out.unionByName(p)
    return out


DEFAULTS = {
    "decision_tree": {"impurity": "gini", "splitter": "best", "max_depth": 10},
    "bagging": {"n": 25, "max_samples": 1.0, "max_features": 0.75},
    "random_forest": {"n": 25, "max_depth": None, "max_features": 0.5},
    "gradient_boosting": {"n": 100, "rate": 0.1, "max_depth": 3},
}


def decision_tree_report(spark: SparkSession, root: str) -> DataFrame:
    """Test-line predictions of a gini decision tree (depth 10) per dataset."""
    return _predict_each(spark, FeatureDatasets(spark, root), "decision_tree", DEFAULTS["decision_tree"])


def bagging_report(spark: SparkSession, root: str) -> DataFrame:
    """Test-line predictions of 25 bagged full-depth trees per dataset."""
    return _predict_each(spark, FeatureDatasets(spark, root), "bagging", DEFAULTS["bagging"])


def random_forest_report(spark: SparkSession, root: str) -> DataFrame:
    """Test-line predictions of a 25-tree random forest per dataset."""
    return _predict_each(spark, FeatureDatasets(spark, root), "random_forest", DEFAULTS["random_forest"])


def gradient_boosting_report(spark: SparkSession, root: str) -> DataFrame:
    """Test-line predictions of 100 rounds of depth-3 boosting per dataset."""
    return _predict_each(spark, FeatureDatasets(spark, root), "gradient_boosting", DEFAULTS["gradient_boosting"])


def grid_scores(data: FeatureDatasets, grids: dict[str, list[dict]]) -> list[tuple[str, str, int, dict, float]]:
    """(dataset, family, config_id, params, weighted F1 on valid) for every dataset with train lines.

    All grid points of a dataset are fitted in one job and scored in another.
    """
    points = [(family, i, p) for family, grid in grids.items() for i, p in enumerate(grid, 1)]

    def one(name):
        model = Search.fit(data.part(name, "train"), [setting(family, p) for family, _, p in points], WIDTH)
        valid = data.part(name, "valid")
        scored = f1_weighted(model.predict(valid).join(valid.select("line_id", "label"), "line_id"), ["setting"])
        f1 = {r.setting: r.f1_weighted for r in scored.collect()}
        return [(name, *point, float(f1.get(i) or 0.0)) for i, point in enumerate(points)]

    found = trees.parallel([lambda n=n: one(n) for n in data.names if data.has_train(n)])
    return [row for rows in found for row in rows]


def choose(scores: list[tuple[str, str, int, dict, float]]) -> dict[str, dict[str, dict]]:
    """Per dataset and family the best params: highest score, earlier config on ties (always a winner)."""
    best: dict[tuple[str, str], tuple[dict, float]] = {}
    for name, family, _, p, score in scores:
        if (name, family) not in best or score > best[name, family][1]:
            best[name, family] = p, score
    out: dict[str, dict[str, dict]] = {}
    for (name, family), (p, _) in best.items():
        out.setdefault(name, {})[family] = p
    return out


def holdout_search_report(spark: SparkSession, root: str) -> DataFrame:
    """Weighted validation F1 of all 16 decision-tree grid points per dataset."""
    data = FeatureDatasets(spark, root)
    rows = [(n, i, p["impurity"], p["splitter"], p["max_depth"], s)
            for n, _, i, p, s in grid_scores(data, {"decision_tree": trees.BINARY_GRIDS["decision_tree"]})]
    data.rows.unpersist()
    return spark.createDataFrame(rows, "dataset string, config_id int, impurity string, splitter string, "
                                       "max_depth int, f1 double")


def tuned_scores(spark: SparkSession, root: str, grids: dict[str, list[dict]]) -> DataFrame:
    """Per dataset and family: the winner on valid, refit on train plus valid, with accuracy and F1 on test."""
    data = FeatureDatasets(spark, root)

    def one(name, winners):
        model = Search.fit(data.part(name, "train", "valid"), [setting(f, p) for f, p in winners.items()], WIDTH)
        test = data.part(name, "test")
        scored = metrics_report(model.predict(test).join(test.select("line_id", "label"), "line_id"), ["setting"])
        found = {r.setting: (r.accuracy, r.f1) for r in scored.collect()}
        return [(name, f, trees.params_text(p), *map(float, found.get(i, (0, 0)))) for i, (f, p) in enumerate(winners.items())]

    chosen = choose(grid_scores(data, grids))
    rows = trees.parallel([lambda n=n, w=w: one(n, w) for n, w in sorted(chosen.items())])
    data.rows.unpersist()
    return spark.createDataFrame([row for part in rows for row in part],
                                 "dataset string, family string, params string, accuracy double, f1 double")


REFIT_GRID = trees._grid(impurity=["entropy", "gini"], splitter=["best"], max_depth=[None, 10, 25])


def refit_and_test_report(spark: SparkSession, root: str) -> DataFrame:
    """Best decision tree by validation F1, refit on train plus valid, scored on test."""
    return tuned_scores(spark, root, {"decision_tree": REFIT_GRID}).drop("family")


def tree_ensemble_experiment_report(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset and tree family: tuned on valid, refit on train plus valid, test accuracy and F1."""
    return tuned_scores(spark, root, trees.BINARY_GRIDS)


# --- grey digit images ------------------------------------------------------------------

DIGITS = "digits28"
DIGIT_CLASSES = 10
FIT_SEED = 45


def digit_splits(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(train, test): valid 784-pixel digits rescaled to [0, 1]; the first six
    sevenths by image_id train, the rest test."""
    from tessera.operators.splits import positional_split
    from tessera.sources import images
    v = images.valid_images(read_table(spark, root, "images"), DIGITS).where(F.size("pixels") == 784)
    v = images.pixel_rescale(v).select("image_id", "label", "features")
    v = trees.with_classes(positional_split(v, "image_id"), DIGIT_CLASSES).persist()
    return v.where(F.col("split") == "train").drop("split"), v.where(F.col("split") == "test").drop("split")


def histogram_boosting_report(spark: SparkSession, root: str, max_depth: int = 3) -> DataFrame:
    """Test predictions of one-vs-rest boosting on binned digit pixels with early stopping."""
    train, test = digit_splits(spark, root)
    model = trees.fit_histogram_boosting(train, DIGIT_CLASSES, max_depth=max_depth)
    return model.predict(test).select("image_id", "prediction")


DIGIT_GRIDS = {
    "decision_tree": trees._grid(impurity=["entropy"], splitter=["best"], max_depth=[10, 25]),
    "bagging": trees._grid(n=[10, 25], max_samples=[1.0, 0.75], max_features=[1.0]),
    "random_forest": trees._grid(n=[10, 25], max_depth=[10, 25], max_features=[1.0]),
    "histogram_boosting": trees._grid(max_depth=[3, 5]),
}


def _digit_fit(family: str, train: DataFrame, p: dict):
    if family == "bagging":
        return trees.fit_bagging_all_features(train, p["n"], p["max_samples"])
    if family == "histogram_boosting":
        return trees.fit_histogram_boosting(train, DIGIT_CLASSES, max_depth=p["max_depth"])
    return trees.FAMILIES[family](train, p)


def digit_tree_experiment_report(spark: SparkSession, root: str) -> DataFrame:
    """Four tree families tuned on rescaled digits; test accuracy and weighted F1 of each winner."""
    from tessera.evaluation.metrics import accuracy
    from tessera.operators.splits import holdout_split, stratified_kfold_assign
    train, test = digit_splits(spark, root)
    held = holdout_split(train, "image_id", 0.3, FIT_SEED).persist()
    fit_part, valid = held.where("split = 'train'").drop("split"), held.where("split = 'valid'").drop("split")
    folds = stratified_kfold_assign(train, "image_id", "label", k=2, shuffle=False).persist()

    def score(family, p):
        if family == "histogram_boosting":
            per = []
            for k in (0, 1):
                m = _digit_fit(family, folds.where(F.col("fold") != k).drop("fold"), p)
                scored = f1_weighted(m.predict(folds.where(F.col("fold") == k).drop("fold"))).first()
                per.append(scored.f1_weighted if scored else 0.0)
            return sum(per) / len(per)
        m = _digit_fit(family, fit_part, p)
        r = f1_weighted(m.predict(valid)).first()
        return 0.0 if r is None else r.f1_weighted

    rows = []
    for family, grid in DIGIT_GRIDS.items():
        scores = trees.parallel([lambda p=p, f=family: score(f, p) for p in grid])
        best = max(range(len(grid)), key=lambda i: (scores[i], -i))
        model = _digit_fit(family, train, grid[best])
        scored = model.predict(test)
        acc = accuracy(scored).first()
        f1 = f1_weighted(scored).first()
        rows.append((family, trees.params_text(grid[best]), float(acc.accuracy) if acc else 0.0,
                     float(f1.f1_weighted) if f1 else 0.0))
    return spark.createDataFrame(rows, "family string, params string, accuracy double, f1_weighted double")
