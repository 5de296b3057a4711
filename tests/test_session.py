import pytest

from tests.support import settings
from tradehall.session import preferring, run_concurrently
from tradehall.sources.scratch import scratch_path, scratch_scope

OWN = "spark.sql.files.maxRecordsPerFile"
UNSET = "spark.sql.files.minPartitionNum"


def test_preferred_config_applies_only_to_unset_keys_and_is_reverted_on_exit(spark):
    with settings(spark, {OWN: "5"}):
        with preferring(spark, {OWN: "7", UNSET: "7"}):
            assert (spark.conf.get(OWN), spark.conf.get(UNSET)) == ("5", "7")
        assert (spark.conf.get(OWN), spark.conf.get(UNSET, None)) == ("5", None)


def test_concurrent_jobs_inherit_caller_scratch_scope(spark):
    def get_scratch_dir(_: object = None) -> str:
        return scratch_path(spark).rpartition("/")[0]

    with scratch_scope(spark):
        assert (
            run_concurrently(spark, get_scratch_dir, range(2))
            == [get_scratch_dir()] * 2
        )


def test_concurrent_job_failure_is_propagated(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda divisor: 1 / divisor, [1, 0, 2])
