"""Reports over what each server's agent ran and mailed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.text import like_ci
from fleetlens.sources.tables import read_table

MAIL_COLUMNS = ["recipients", "subject", "sent_status", "send_request_date", "sent_date", "last_mod_date"]


def mail_status(items: DataFrame) -> DataFrame:
    """Every mail item in its latest state, with the number of items its server has in that state.

    An item is exported once per state; of two states at the same time, unsent is the earlier one.
    """
    latest = (items.groupBy("server_name", "mailitem_id")
                   .agg(F.max_by(F.struct(*MAIL_COLUMNS),
                                 F.struct("last_mod_date", F.col("sent_status") != "unsent")).alias("m"))
                   .select("server_name", "mailitem_id", "m.*"))
    counts = latest.groupBy("server_name", "sent_status").agg(F.count(F.lit(1)).alias("items_in_status"))
    return latest.join(counts, ["server_name", "sent_status"]).select(
        "server_name", "mailitem_id", *MAIL_COLUMNS, "items_in_status")


MAIL_STATUS_SQL = """
WITH latest AS (
  SELECT * FROM mail_items QUALIFY row_number() OVER (
    PARTITION BY server_name, mailitem_id ORDER BY last_mod_date DESC, sent_status = 'unsent') = 1)
SELECT server_name, mailitem_id, recipients, subject, sent_status, send_request_date, sent_date, last_mod_date,
       count(*) OVER (PARTITION BY server_name, sent_status) AS items_in_status
FROM latest
"""


def job_error_report(jobs: DataFrame, category_id: int, pattern: str) -> DataFrame:
    """Messages of one category's jobs that match a LIKE pattern (case ignored), from history and errors.

    ``logged_in`` tells the list an entry is from; columns that this list lacks are null.
    """
    j = jobs.where(F.col("category_id") == category_id).withColumnRenamed("name", "job_name")
    job = ["server_name", "job_id", "job_name", "category_name"]
    history = j.select(*job, F.inline("history")).select(
        *job, F.lit("history").alias("logged_in"), F.col("instance_id").alias("entry_id"),
        F.col("run_start").alias("logged_at"), "message", "step_id", "step_name", "run_status")
    errors = j.select(*job, F.inline("errors")).select(
        *job, F.lit("errors").alias("logged_in"), F.col("error_id").alias("entry_id"),
        F.col("log_time").alias("logged_at"), "message", "database_name", "source")
    return history.unionByName(errors, allowMissingColumns=True).where(like_ci("message", pattern)).distinct()


JOB_ERROR_REPORT_SQL = """
WITH h AS (SELECT server_name, job_id, name, category_name, unnest(history) AS e FROM agent_jobs WHERE category_id = 6),
r AS (SELECT server_name, job_id, name, category_name, unnest(errors) AS e FROM agent_jobs WHERE category_id = 6)
SELECT DISTINCT server_name, job_id, name AS job_name, category_name, 'history' AS logged_in,
       e['instance_id'] AS entry_id, e['run_start'] AS logged_at, e['message'] AS message, e['step_id'] AS step_id,
       e['step_name'] AS step_name, e['run_status'] AS run_status, NULL AS database_name, NULL AS source
FROM h WHERE e['message'] ILIKE '%operating system error%'
UNION ALL
SELECT DISTINCT server_name, job_id, name, category_name, 'errors', e['error_id'], e['log_time'], e['message'],
       NULL, NULL, NULL, e['database_name'], e['source']
FROM r WHERE e['message'] ILIKE '%operating system error%'
"""


def agent_job_status(jobs: DataFrame) -> DataFrame:
    """Runs, failures, last outcome and last success of every job, also of jobs that never ran.

    A job's row holds its whole history, so its state is worked out where the row is read.
    """
    def order(run):
        return F.struct(run["run_start"], run["instance_id"])

    runs = F.array_distinct(F.transform(
        F.filter("history", lambda h: h["step_id"] == 0),
        lambda h: F.struct(*[h[c].alias(c) for c in ("run_start", "instance_id", "run_status", "run_duration_s")])))
    j = (jobs.select("job_id", "server_name", "name", "is_enabled", runs.alias("runs"))
             .withColumn("last", F.array_max("runs"))
             .withColumn("good", F.array_max(F.filter("runs", lambda r: r["run_status"] == 1)))
             .withColumn("failed", F.filter("runs", lambda r: r["run_status"] == 0)))
    since = F.filter("failed", lambda r: F.col("good").isNull() | (order(r) > order(F.col("good"))))
    seconds = F.filter(F.col("runs.run_duration_s"), lambda s: s.isNotNull())
    total = F.aggregate(seconds, F.lit(0.0), lambda a, s: a + s)
    return j.select("job_id", "server_name", "name", "is_enabled", F.size("runs").cast("bigint").alias("runs"),
                    F.size("failed").cast("bigint").alias("failed_runs"), F.col("last.run_start").alias("last_run_start"),
                    F.col("last.run_status").alias("last_run_status"), F.col("good.run_start").alias("last_success_start"),
                    F.size(since).cast("bigint").alias("failures_since_success"),
                    F.try_divide(total, F.size(seconds)).alias("avg_duration_s"))


def failed_runs(jobs: DataFrame) -> DataFrame:
    """Server and start of every run of a job that failed."""
    runs = F.array_distinct(F.transform(
        F.filter("history", lambda h: (h["step_id"] == 0) & (h["run_status"] == 0)),
        lambda h: F.struct(h["run_start"].alias("run_start"), h["instance_id"].alias("instance_id"))))
    return jobs.select("server_name", F.explode(runs).alias("run")).select("server_name", "run.run_start")


AGENT_JOB_STATUS_SQL = """
WITH h AS (SELECT job_id, unnest(history) AS e FROM agent_jobs),
r AS (SELECT DISTINCT ON (job_id, e['instance_id']) job_id, e['instance_id'] AS i, e['run_start'] AS t,
             e['run_status'] AS s, e['run_duration_s'] AS d FROM h WHERE e['step_id'] = 0),
n AS (SELECT *, count(*) FILTER (WHERE s = 1) OVER (PARTITION BY job_id ORDER BY t DESC, i DESC) AS later FROM r)
SELECT j.job_id, server_name, name, is_enabled, count(i) AS runs, count(*) FILTER (WHERE s = 0) AS failed_runs,
       max(t) AS last_run_start, last(s ORDER BY t, i) AS last_run_status,
       max(t) FILTER (WHERE s = 1) AS last_success_start,
       count(*) FILTER (WHERE s = 0 AND later = 0) AS failures_since_success, avg(d) AS avg_duration_s
FROM agent_jobs j LEFT JOIN n USING (job_id) GROUP BY ALL
"""


# --------------------------------------------------------------------------- jobs over a folder

def run_mail_status(spark: SparkSession, folder: str) -> DataFrame:
    return mail_status(read_table(spark, folder, "mail_items"))


def run_agent_job_status(spark: SparkSession, folder: str) -> DataFrame:
    return agent_job_status(read_table(spark, folder, "agent_jobs"))


def run_job_error_report(spark: SparkSession, folder: str) -> DataFrame:
    return job_error_report(read_table(spark, folder, "agent_jobs"), 6, "%operating system error%")
