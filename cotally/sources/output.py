"""Atomic, idempotent output publishing for batch jobs."""

import json
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import SparkSession

from cotally.sources.filesystem import FileSystem

RECEIPT = "_RECEIPT.json"


def require_inputs(spark: SparkSession, *paths: str) -> None:
    """Raise ``FileNotFoundError`` listing every path or glob that matches nothing."""
    missing = [path for path in paths if not FileSystem(spark, path).matches(path)]
    if missing:
        raise FileNotFoundError(f"input not found: {', '.join(missing)}")


def publish(
    spark: SparkSession,
    output_dir: str,
    write_fn: Callable[[str], None],
    *,
    job: str,
    inputs: Sequence[str],
    settings: Mapping[str, object] | None = None,
) -> None:
    """Run ``write_fn`` on a hidden staging directory next to ``output_dir``, then rename the result into place.

    Readers never see partial output, so the job is safe to retry after a failure at any point.
    A manifest (``RECEIPT``) in the output records the job, its settings and a fingerprint of its input files.
    A rerun with a matching manifest is a no-op. Anything else at ``output_dir`` is never overwritten:
    the job raises ``FileExistsError`` before doing any work.
    """
    require_inputs(spark, *inputs)
    fs = FileSystem(spark, output_dir)
    manifest = json.dumps(
        {
            "job": job,
            "inputs": list(inputs),
            "input_files": _fingerprint_inputs(spark, inputs),
            **(settings or {}),
        }
    )
    if fs.exists(output_dir):
        if (
            fs.exists(f"{output_dir}/{RECEIPT}")
            and fs.read_text(f"{output_dir}/{RECEIPT}") == manifest
        ):
            return
        raise FileExistsError(
            f"{output_dir} exists and is not the output of this run; name a new folder"
        )

    parent_dir = fs.qualified(output_dir).rpartition("/")[0]
    staging_dir = f"{parent_dir}/.staging-{uuid.uuid4().hex}"
    fs.make_temporary(staging_dir)
    try:
        write_fn(f"{staging_dir}/output")
        fs.write_text(f"{staging_dir}/output/{RECEIPT}", manifest)
        fs.rename(f"{staging_dir}/output", output_dir)
    finally:
        fs.discard(staging_dir)


def _fingerprint_inputs(spark: SparkSession, inputs: Sequence[str]) -> int | None:
    """Hash the paths, sizes and modification times of the input files without reading their contents."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(sorted(set(inputs)))
    )
    return files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]
