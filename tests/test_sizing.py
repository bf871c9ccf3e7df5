import pytest
from shelfmart.sources import sizing


def test_sized_session_inherits_caller_config(spark, tidy_source, configure):
    configure(
        {
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.files.maxPartitionBytes": "1MB",
        }
    )
    conf = sizing.build_sized_session(spark, tidy_source, ["order_line", "absent"]).conf
    assert conf.get("spark.sql.session.timeZone") == "UTC"
    assert conf.get("spark.sql.files.maxPartitionBytes") == str(1 << 20)
    assert conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == str(
        sizing.TARGET_TASK_BYTES
    )


def test_application_level_config_is_not_copied(spark, tmp_path):
    config_key = "spark.checkpoint.dir"
    caller_session = spark.newSession()
    caller_session._jsparkSession.sessionState().conf().setConfString(
        config_key, str(tmp_path)
    )
    sized_session = sizing.build_sized_session(caller_session, str(tmp_path), [])
    assert sized_session.conf.get(config_key) == spark.conf.get(config_key)
