"""Test paginated, parallel listing of large flat directories. All file names are synthetic."""

import random
from bisect import bisect_right
from collections import Counter
from datetime import UTC, datetime
from itertools import takewhile
from types import SimpleNamespace

import pytest
from pyspark import AccumulatorParam, TaskContext

from shelfpulse.sources.folders import list_folder
from shelfpulse.sources.listers import Lister, MountedLister, ObjectStoreLister
from shelfpulse.sources.listing import list_files
from tests.support import write_files

KEY_GENERATORS = {
    "numbered": lambda rng, n: f"weekly/performance/export-{n:07d}.csv",
    "by_vendor": lambda rng, n: f"daily/V{rng.choice([1, 1, 1, n % 900]):04d}-W{n}.csv",
    "hashed": lambda rng, n: f"{rng.getrandbits(64):016x}",
    "mixed": lambda rng, n: "".join(rng.choices("_. 9zZé日😀/", k=rng.randint(0, 6)))
    + "x",
}


def make_fake_client_factory(keys):
    """Return a factory for fake object store clients that list ``keys`` with S3 semantics."""
    keys = sorted(keys)

    def list_objects_v2(**request):
        start = bisect_right(
            keys, request.get("ContinuationToken", request["StartAfter"])
        )
        next_keys = keys[start : start + request["MaxKeys"] + 1]
        matching_keys = list(
            takewhile(lambda key: key.startswith(request["Prefix"]), next_keys)
        )
        page = matching_keys[: request["MaxKeys"]]
        modified_at = datetime.fromtimestamp(7, UTC)
        response = {
            "IsTruncated": page != matching_keys,
            "NextContinuationToken": page and page[-1],
        }
        items = [
            {"Key": key, "Size": len(key), "LastModified": modified_at} for key in page
        ]
        return response | ({"Contents": items} if items else {})

    return lambda: SimpleNamespace(list_objects_v2=list_objects_v2)


def make_store_lister(names):
    ignored_keys = ["zone", "zone/", "zone/folder/", "zone0", "a"]
    client_factory = make_fake_client_factory(
        [*ignored_keys, *(f"zone/{name}" for name in names)]
    )
    return ObjectStoreLister("s3://shop/zone", client_factory, pages_per_task=4)


@pytest.fixture(scope="module")
def flat_folder(tmp_path_factory):
    contents = {f"flat/{'._x'[n % 3]}{n}.csv": "x" * (n % 5) for n in range(6000)}
    root = write_files(
        tmp_path_factory.mktemp("large"), contents | {"flat/deep/er/a b.csv": "x"}
    )
    return root, {path: len(text) for path, text in contents.items()} | {
        "flat/deep/er/a b.csv": 1
    }


def test_flat_directory_listing_is_paginated_and_range_partitioned(spark, flat_folder):
    class ListAccumulatorParam(AccumulatorParam):
        def zero(self, value):
            return []

        def addInPlace(self, value1, value2):
            return value1 + value2

    class SpyLister(MountedLister):
        def looked_at(self, files):
            pages.add(
                [(TaskContext.get().partitionId(), [file.path for file in files])]
            )
            return super().looked_at(files)

    root, sizes = flat_folder
    pages = spark.sparkContext.accumulator([], ListAccumulatorParam())
    listing = list_files(spark, SpyLister(root.as_uri()), page_size=100).collect()
    assert sorted((row.file_path, row.size) for row in listing) == sorted(sizes.items())
    assert max(len(paths) for _, paths in pages.value) == 100
    partitions = [
        partition
        for _, partition in sorted(
            (p, partition) for partition, paths in pages.value for p in paths
        )
    ]
    parallelism = min(spark.sparkContext.defaultParallelism, 60)
    assert partitions == sorted(partitions) and len(partitions) == len(sizes)
    assert max(Counter(partitions).values()) < 2 * len(sizes) / parallelism


def test_generic_lister_matches_mounted_lister(spark, flat_folder):
    root, _ = flat_folder
    listing_dfs = (
        list_files(spark, lister_cls(root.as_uri()))
        for lister_cls in (Lister, MountedLister)
    )
    generic_rows, mounted_rows = (sorted(df.collect()) for df in listing_dfs)
    assert generic_rows == mounted_rows


def test_skips_empty_directories_and_lists_dangling_symlinks(spark, tmp_path):
    (tmp_path / "empty").mkdir()
    assert list_folder(spark, tmp_path).count() == 0
    (tmp_path / "gone.csv").symlink_to(tmp_path / "nowhere")
    assert [row.file_path for row in list_folder(spark, tmp_path).collect()] == [
        "gone.csv"
    ]


@pytest.mark.parametrize("naming", KEY_GENERATORS)
def test_key_ranges_split_and_cover_each_key_exactly_once(naming):
    rng = random.Random(0)
    names = {KEY_GENERATORS[naming](rng, n) for n in range(40_000)}
    lister = make_store_lister(names)
    pending, listed_paths, passes = [lister.root()], [], 0
    while pending:
        results = [list(lister.entries(entry, page_size=50)) for entry in pending]
        paths_per_task = [
            [e.file_path for e in entries if not e.is_pending] for entries in results
        ]
        assert max(map(len, paths_per_task)) <= 200
        listed_paths += [path for paths in paths_per_task for path in paths]
        pending, passes = [
            e for entries in results for e in entries if e.is_pending
        ], passes + 1
    assert sorted(listed_paths) == sorted(names)
    assert passes <= 12 < len(names) / 200 / 5


def test_lists_object_store_in_parallel_by_key_range(spark):
    names = [f"export-{n}.csv" for n in range(3000)]
    listing = list_files(spark, make_store_lister(names), page_size=50).collect()
    expected = [
        (f"shop/zone/{name}", name, len(f"zone/{name}"), 7 * 10**6) for name in names
    ]
    assert sorted(listing) == sorted(expected)
