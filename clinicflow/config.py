"""Session settings and shared constants.

`as_of` is always explicit: the jobs never read the wall clock, so a rerun over
the same snapshot gives the same answer.
"""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile

from pyspark.sql import SparkSession

# The reference instant of the clinic data set (a Monday, noon).
AS_OF = dt.datetime(2024, 1, 15, 12, 0, 0)

# Session key under which callers hand the AES key to the jobs.
KEY_CONF = "clinicflow.encryption.key"
# The key that the session drew for itself, if it did.
DRAWN_CONF = "clinicflow.encryption.drawn"


def clinic_session(master: str = "local[*]", shuffle_partitions: int = 8,
                   app_name: str = "clinicflow", extra: dict | None = None) -> SparkSession:
    """A SparkSession with the settings the jobs rely on.

    UTC session time zone (weekday, labels and dates behave as on a UTC server),
    AQE with skew-join splitting, no web UI.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    On a cluster this is the shared folder named by `spark.checkpoint.dir`. A local session that
    names none gets a fresh private folder; a cluster's executors could not share one.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="clinicflow-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def encryption_key(spark: SparkSession, lasting: bool = False) -> str:
    """The AES key text handed in by the caller through the session.

    When the caller set none, a random key is drawn once per session, so values
    encrypted in this session decrypt in it and nothing is tied to a stored key.
    Output that outlives the session (`lasting`) needs a key from the caller,
    as nobody could read it again without one.
    """
    key = spark.conf.get(KEY_CONF, None)
    if lasting and (not key or spark.conf.get(DRAWN_CONF, None) == key):
        raise ValueError(f"set {KEY_CONF} before writing encrypted tables")
    if not key:
        key = os.urandom(16).hex()
        spark.conf.set(KEY_CONF, key)
        spark.conf.set(DRAWN_CONF, key)
    return key
