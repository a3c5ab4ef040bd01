"""A fitted classifier bundled with the feature preprocessing used to train it."""

from dataclasses import asdict, dataclass
from datetime import datetime, timezone

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get

from creditloom.functions.amounts import flag, or_zero
from creditloom.models.classifiers import CLASSIFIERS, COLUMN_PARAMS
from creditloom.preparation.recipe import Recipe
from creditloom.preparation.scaling import Scaling
from creditloom.storage import files

DECISION_THRESHOLD = 0.5

# Written last, so its presence marks a saved scorecard as complete.
_MANIFEST = "scorecard.json"


def build_input_vector(scaling: Scaling, standardised: bool) -> Column:
    """Build a classifier's feature vector, imputing nulls and optionally standardising."""
    features = (
        scaling.filled_z_scores(col("features"))
        if standardised
        else scaling.filled_row()
    )
    return array_to_vector(features).alias(COLUMN_PARAMS["featuresCol"])


@dataclass(frozen=True)
class Scorecard:
    """The preprocessing and classifier that map a loan's features to its probability of default."""

    name: str
    recipe: Recipe
    scaling: Scaling
    classifier: Transformer

    def score(self, features_df: DataFrame, *keep_cols: str) -> DataFrame:
        """Score a feature table, returning ``keep_cols``, ``probability`` and ``prediction``."""
        input_vector = build_input_vector(
            self.scaling, CLASSIFIERS[self.name].needs_standard_scale
        )
        return self.score_inputs(
            self.recipe.apply(features_df).select(*keep_cols, input_vector), *keep_cols
        )

    def score_inputs(self, input_df: DataFrame, *keep_cols: str) -> DataFrame:
        """Like :meth:`score`, for rows that already have the :func:`build_input_vector` column."""
        spec = CLASSIFIERS[self.name]
        scored_df = self.classifier.transform(input_df)
        # A classifier trained without any defaults only outputs a probability for class 0.
        positive_probability = or_zero(
            get(vector_to_array(COLUMN_PARAMS["probabilityCol"]), 1)
        )
        probability = col("probability")
        is_default = (
            probability >= DECISION_THRESHOLD
            if spec.even_odds_are_default
            else probability > DECISION_THRESHOLD
        )
        probabilities_df = scored_df.select(
            *keep_cols, positive_probability.alias("probability")
        )
        return probabilities_df.withColumn("prediction", flag(is_default))

    def save(self, spark: SparkSession, model_dir: str) -> str:
        """Save the scorecard as a new timestamped version in ``model_dir`` and return its path."""
        path = f"{model_dir}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"
        PipelineModel([self.classifier]).save(f"{path}/classifier")
        self.recipe.save(f"{path}/recipe")
        manifest = {"name": self.name, "scaling": asdict(self.scaling)}
        files.write_json(spark, f"{path}/{_MANIFEST}", manifest)
        return path

    @staticmethod
    def is_saved_in(spark: SparkSession, model_dir: str) -> bool:
        """Return whether ``model_dir`` contains a complete scorecard."""
        return bool(files.glob_paths(spark, f"{model_dir}/*/{_MANIFEST}"))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "Scorecard":
        """Load the latest complete scorecard from ``model_dir``."""
        manifest_paths = files.glob_paths(spark, f"{model_dir}/*/{_MANIFEST}")
        if not manifest_paths:
            raise FileNotFoundError(f"No scorecard has been saved in {model_dir}.")
        manifest = files.read_json(spark, manifest_paths[-1])
        path = manifest_paths[-1].removesuffix(f"/{_MANIFEST}")
        (classifier,) = PipelineModel.load(f"{path}/classifier").stages
        recipe = Recipe.load(spark, f"{path}/recipe")
        scaling = Scaling(**manifest["scaling"])
        return cls(manifest["name"], recipe, scaling, classifier)
