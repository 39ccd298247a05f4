"""Jobs that profile the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from duecast.reports import exchange_rates, inputs
from duecast.settings import DEFAULT_SETTINGS, Settings
from duecast.sources.inputs import read_table
from duecast.storage.output import Output


def key_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of row counts per key: invoices per id, and payments per invoice."""
    return inputs.key_multiplicity(*_read_raw_tables(spark, data_dir))


def entity_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each company's invoices by status, and its distinct customers, currencies and accounts."""
    return inputs.entity_cardinality(read_table(spark, data_dir, "invoices"))


def relationship_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each customer and account belongs to one company, and each customer uses one currency."""
    return inputs.relationship_cardinality(read_table(spark, data_dir, "invoices"))


def unpaid_invoice_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of invoices with no payments."""
    return inputs.unpaid_invoice_share(*_read_raw_tables(spark, data_dir))


def value_distribution(
    spark: SparkSession, data_dir: str, *, top_delays: int = 20
) -> DataFrame:
    """Report the frequency of each status and payment term, and of the most common clearing delays."""
    return inputs.value_distribution(
        read_table(spark, data_dir, "invoices"), top_delays
    )


def profile_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics for every column of the raw invoices and payments."""
    return inputs.profile_inputs(*_read_raw_tables(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column in a single pass, approximating distinct counts and quartiles with bounded error."""
    return inputs.profile_inputs(*_read_raw_tables(spark, data_dir), exact=False)


def fx_outliers(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarise the exchange rates on USD invoices, which should be 1, and count the outliers."""
    return exchange_rates.fx_outliers(read_table(spark, data_dir, "invoices"), settings)


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and tail quantiles of each currency's exchange rates for outlier detection."""
    return exchange_rates.rate_quantile_estimates(
        read_table(spark, data_dir, "invoices")
    )


def payment_histograms(
    spark: SparkSession, data_dir: str, *, bins: int = 50
) -> DataFrame:
    """Compute histograms of payment amounts and exchange rates."""
    return inputs.payment_histograms(
        read_table(spark, data_dir, "invoice_payments"), bins
    )


def monthly_payment_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invoices paid in each month to identify sparse or incomplete periods."""
    return inputs.monthly_payment_volume(
        read_table(spark, data_dir, "invoice_payments")
    )


def approx_paid_invoice_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct invoices paid per month, per year and overall.

    Writes ``monthly_sketches`` and derives all estimates from that small table without rescanning payments.
    """
    sketches = inputs.monthly_payment_sketches(
        read_table(spark, data_dir, "invoice_payments")
    )
    return inputs.paid_invoice_estimates(
        Output(spark, output_dir).table("monthly_sketches").replace(sketches)
    )


def _read_raw_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "invoices"), read_table(
        spark, data_dir, "invoice_payments"
    )
