"""Persist training splits for reuse across runs with the same inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from duecast.functions.expressions import with_columns, is_in
from duecast.operators.profile import build_summary_profile
from duecast.plans.training import TrainingPlan, require_sound_training_set
from duecast.receivables.weighting import SPLITS
from duecast.settings import DEFAULT_SETTINGS, Settings
from duecast.sources.inputs import fingerprint, list_input_files
from duecast.sources.schemas import ID_COLUMNS
from duecast.storage.output import Output


class SplitStore:
    """An output directory's ``splits`` table, partitioned by split so each can be read independently."""

    def __init__(
        self, output: Output, data_dir: str, settings: Settings = DEFAULT_SETTINGS
    ):
        self.spark = output.location.spark
        self.data_dir = data_dir
        self.settings = settings
        self.table = output.table("splits")
        self.input_files = list_input_files(
            self.spark, data_dir, "invoices", "invoice_payments"
        )
        self.fingerprint = fingerprint(self.input_files, settings)

    def store(self, training_set: DataFrame) -> DataFrame:
        """Overwrite the stored splits if the newly written rows pass validation."""
        metadata = {"fingerprint": self.fingerprint}
        return self.table.replace(
            training_set,
            partition_by=["split"],
            notes=metadata,
            check=require_sound_training_set,
        )

    def current(self) -> DataFrame:
        """Return the stored training set, rebuilding it if the input files or settings have changed."""
        if self.table.notes.get("fingerprint") == self.fingerprint:
            return self.table.read()
        return self.store(
            TrainingPlan.read(self.spark, self.data_dir, self.settings).training_set
        )

    def load(self, split_names: Sequence[str] = SPLITS) -> DataFrame:
        """Load splits for training: drop date columns, and cast IDs to strings so they aren't used as features."""
        df = _drop_date_columns(self.table.read().filter(is_in("split", split_names)))
        return with_columns(
            df, **{name: f"string({name})" for name in df.columns if name in ID_COLUMNS}
        )


def load_training_set(
    spark: SparkSession, data_dir: str, splits_dir: str | None, settings: Settings
) -> DataFrame:
    """Build the training set for ``data_dir``. If ``splits_dir`` is set, persist it there and reuse it across jobs."""
    if splits_dir is None:
        return TrainingPlan.read(spark, data_dir, settings).training_set
    return SplitStore(Output(spark, splits_dir), data_dir, settings).current()


def split_profiles(training_set: DataFrame) -> DataFrame:
    """Return summary statistics per split and non-date column, to detect drift between splits."""
    return build_summary_profile(
        _drop_date_columns(training_set), ID_COLUMNS, by=["split"]
    )


def _drop_date_columns(df: DataFrame) -> DataFrame:
    return df.drop(*(name for name, dtype in df.dtypes if dtype == "date"))
