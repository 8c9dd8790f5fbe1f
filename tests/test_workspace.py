from strata.workspace import PARTITION_BYTES, checkpoint_root, fresh_folder, shuffle_partitions_for


def test_shuffle_partitions_for_sizes_partitions():
    assert shuffle_partitions_for(0) == 1
    assert shuffle_partitions_for(PARTITION_BYTES) == 1
    assert shuffle_partitions_for(PARTITION_BYTES + 1) == 2
    assert shuffle_partitions_for(100 * 2**40) == 409_600


def test_fresh_folders_live_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = fresh_folder(spark, "job"), fresh_folder(spark, "job")
    assert a.startswith(root + "/job-") and b.startswith(root + "/job-") and a != b
