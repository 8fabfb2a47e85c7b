"""Providers and their national registry records: as of a service, and by similar names."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ALWAYS, _NEVER = date(1000, 1, 1), date(9999, 12, 31)


def registry_periods(extracts: DataFrame) -> DataFrame:
    """Each number's record in every extract, valid from its date until the number's next extract.

    Of several rows in one extract the one with the greatest id counts.  A last
    period without a record, ``from_date`` first, covers the time before.
    """
    record = F.struct("record_id", "extract_date", "enumeration_type", "taxonomies")
    latest = extracts.groupBy("number", "extract_date").agg(F.max_by(record, "record_id").alias("record"))
    primary = F.filter("record.taxonomies", lambda t: t["primary"])
    records = latest.select(
        "number",
        F.col("extract_date").alias("from_date"),
        "record.record_id",
        "record.extract_date",
        "record.enumeration_type",
        F.array_min(F.transform(primary, lambda t: t["code"])).alias("taxonomy_code"),
    )
    until = F.lead("from_date", 1, _NEVER).over(Window.partitionBy("number").orderBy("from_date"))
    return records.withColumn("until_date", until)


def registry_record_at_service(fact: DataFrame, dim_provider: DataFrame, extracts: DataFrame) -> DataFrame:
    """Every billing line with its provider's registry record as it stood on the service date.

    Each provider gets periods that cover all time, with no record before the
    first extract that holds its number, so one join finds number and record of
    every line, and never more than one.
    """
    numbers = dim_provider.where("ProviderID IS NOT NULL").groupBy("ProviderID").agg(F.min("NPI").cast("string").alias("npi_id"))
    periods = registry_periods(extracts)
    first = periods.groupBy(F.col("number").alias("npi_id")).agg(F.min("from_date").alias("first"))
    before = numbers.join(first, "npi_id", "left").select("ProviderID", "npi_id", F.lit(_ALWAYS).alias("from_date"), F.coalesce("first", F.lit(_NEVER)).alias("until_date"))
    known = numbers.join(periods, F.col("npi_id") == F.col("number")).drop("number")
    history = known.unionByName(before, allowMissingColumns=True)
    lines = fact.select("TransactionID", "ServiceDate", "FK_ProviderID")
    at_service = (F.col("FK_ProviderID") == F.col("ProviderID")) & (F.col("ServiceDate") >= F.col("from_date")) & (F.col("ServiceDate") < F.col("until_date"))
    return lines.join(history, at_service, "left").select(
        "TransactionID", "ServiceDate", "npi_id", "record_id", "extract_date", "enumeration_type", "taxonomy_code"
    )


# --- similar names -----------------------------------------------------------------------

MAX_EDITS = 2


def full_name(first: str, last: str) -> Column:
    """Both names in lower case without outer spaces, joined by a space; NULL when both are empty."""
    parts = [F.lower(F.trim(F.coalesce(F.col(c), F.lit("")))) for c in (first, last)]
    return F.nullif(F.concat(parts[0], F.lit(" "), parts[1]), F.lit(" "))


def deletion_keys(name: str, edits: int = MAX_EDITS) -> Column:
    """All texts left when up to ``edits`` characters of the column ``name`` are deleted."""

    def shorter(text: Column) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.char_length(text), F.lit(1)))
        return F.transform(places, lambda at: F.concat(F.substring(text, F.lit(1), at - 1), F.substring(text, at + 1, F.char_length(text))))

    keys = F.array(F.col(name))
    for _ in range(edits):
        keys = F.array_distinct(F.concat(keys, F.flatten(F.transform(keys, shorter))))
    return keys


def provider_name_match(dim_provider: DataFrame, dim_npi: DataFrame, edits: int = MAX_EDITS) -> DataFrame:
    """Registered persons named nearly like providers whose number is not in the registry.

    Names within ``edits`` single-character changes of each other have a text in
    common after as many deletions, so names meet under such texts and only those
    that meet are compared.  Each name is looked up once, however many bear it.
    """
    registered = dim_npi.select(F.col("npi_id").alias("number")).where("number IS NOT NULL").distinct()
    unknown = dim_provider.join(registered, F.col("NPI").cast("string") == F.col("number"), "left_anti")
    unknown = unknown.select("ProviderID", "NPI", full_name("FirstName", "LastName").alias("name")).distinct()
    persons = dim_npi.where("coalesce(organisation_name, '') = ''").select(F.col("npi_id").alias("candidate_npi"), full_name("first_name", "last_name").alias("candidate"))
    ours = unknown.select("name").where("name IS NOT NULL").distinct().select("name", F.explode(deletion_keys("name", edits)).alias("key"))
    theirs = persons.select("candidate").where("candidate IS NOT NULL").distinct().select("candidate", F.explode(deletion_keys("candidate", edits)).alias("key"))
    close = ours.join(theirs, "key").select("name", "candidate").distinct().withColumn("distance", F.levenshtein("name", "candidate"))
    found = close.where(F.col("distance") <= edits).join(persons, "candidate").select("name", "candidate_npi", "distance")
    matches = unknown.join(found, "name").groupBy("ProviderID", "NPI", "candidate_npi").agg(F.min("distance").alias("distance"))
    providers = unknown.select("ProviderID", "NPI").distinct()
    return providers.join(matches, ["ProviderID", "NPI"], "left").select("ProviderID", "NPI", "candidate_npi", "distance")
