"""Read the loan book from a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.sources.footers import require_columns_in_every_file
from creditloom.sources.schemas import SCHEMAS, IncompleteSourceError
from creditloom.storage import files

TABLE_SUFFIX = ".parquet"

# Process a backlog in micro-batches of about this size to limit reprocessing after a failure.
BYTES_PER_BATCH = 64 * 2**30


class LoanBook:
    """Reader for the tables in ``folder``, each a file or folder named ``<name>.parquet``.

    A table's folder may be partitioned by any of its columns.

    Tables are loaded lazily, so a job requires only the tables it reads. The properties rename
    a table's ``id`` to match the foreign key columns that reference it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def table_names(self) -> list[str]:
        """List all table names in the folder, including any that are not part of the loan book."""
        paths = files.glob_paths(self.spark, f"{self.folder}/*{TABLE_SUFFIX}")
        return [path.rsplit("/", 1)[1].removesuffix(TABLE_SUFFIX) for path in paths]

    def tables(self) -> dict[str, DataFrame]:
        """Return all loan book tables, or raise an error listing the missing ones."""
        missing = sorted(set(SCHEMAS) - set(self.table_names()))
        if missing:
            raise IncompleteSourceError(
                f"{self.folder} lacks the table(s) {', '.join(missing)}."
            )
        return {name: self.table(name) for name in SCHEMAS}

    def table(self, name: str) -> DataFrame:
        """Return the raw table, read with its declared schema."""
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def stream(self, name: str) -> DataFrame:
        """Return a streaming DataFrame over the table's existing and newly added files."""
        schema = self.table(name).schema
        reader = self.spark.readStream.option("maxBytesPerTrigger", BYTES_PER_BATCH)
        # The file source only accepts a single file as a glob pattern, hence the braces.
        path = self.path(
            name if files.is_folder(self.spark, self.path(name)) else f"{{{name}}}"
        )
        return _restore_column_order(reader.schema(schema).parquet(path), name)

    def path(self, name: str) -> str:
        """Return the path of the table ``name``."""
        return f"{self.folder}/{name}{TABLE_SUFFIX}"

    def _open(self, name: str) -> DataFrame:
        if not files.exists(self.spark, self.path(name)):
            raise IncompleteSourceError(f"{self.folder} lacks the table {name}.")
        table = self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
        require_columns_in_every_file(name, table, name + TABLE_SUFFIX)
        return _restore_column_order(table, name)

    @property
    def members(self) -> DataFrame:
        return self.table("members").withColumnRenamed("id", "member_id")

    @property
    def loans(self) -> DataFrame:
        return self.table("loan_accounts").withColumnRenamed("id", "loan_id")

    @property
    def installments(self) -> DataFrame:
        return self.table("loan_installments")

    @property
    def ageing(self) -> DataFrame:
        return self.table("loan_ageing_snapshot").withColumnRenamed(
            "loan_account_id", "loan_id"
        )

    @property
    def savings_accounts(self) -> DataFrame:
        return self.table("savings_accounts").withColumnRenamed(
            "id", "savings_account_id"
        )

    @property
    def transactions(self) -> DataFrame:
        return self.table("savings_transactions")

    @property
    def penalties(self) -> DataFrame:
        return self.table("penalty_applied")

    @property
    def meetings(self) -> DataFrame:
        return self.table("meeting_records").withColumnRenamed("id", "meeting_id")

    @property
    def attendance(self) -> DataFrame:
        return self.table("attendance_records")

    @property
    def kyc_submissions(self) -> DataFrame:
        return self.table("kyc_submissions")

    @property
    def guarantees(self) -> DataFrame:
        return self.table("loan_guarantors").withColumnRenamed(
            "loan_account_id", "loan_id"
        )

    @property
    def exposure_snapshots(self) -> DataFrame:
        return self.table("guarantor_exposure_snapshots")


def _restore_column_order(table: DataFrame, name: str) -> DataFrame:
    """Restore the declared column order, since Spark puts partition columns last."""
    declared_columns = SCHEMAS[name].names
    return (
        table if table.columns == declared_columns else table.select(*declared_columns)
    )
