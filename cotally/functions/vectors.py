"""Dense vector utilities: column validation and shared NumPy routines that run on executors."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import expr


def is_finite_vector(column: str, dims: int) -> Column:
    """Check whether the named array column holds exactly ``dims`` finite numbers. The result is never null."""
    all_finite = f"forall(`{column}`, x -> abs(x) < double('infinity'))"
    return expr(f"coalesce(size(`{column}`) = {dims} AND {all_finite}, false)")


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dims: int | None = None
) -> np.ndarray:
    """Convert non-null, equal-length Arrow lists to the rows of a float64 matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if dims is None:
        dims = len(vectors[0]) if len(vectors) else 0
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64, copy=False).reshape(len(vectors), dims)


def extract_finite_rows(vectors: pa.Array, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the Arrow lists with exactly ``dims`` finite numbers, and those lists as a matrix."""
    valid_mask = vectors.value_lengths().fill_null(-1).to_numpy() == dims
    points = to_matrix(vectors.filter(valid_mask), dims)
    finite_mask = np.isfinite(points).all(axis=1)
    valid_mask[valid_mask] = finite_mask
    return valid_mask, points[finite_mask]


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to Arrow lists."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def sq_norms(points: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", points, points)


def sq_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances one dimension at a time, so identical points have a distance of exactly 0."""
    distances = np.zeros((len(centroids), len(points)))
    for point_coords, centroid_coords in zip(
        np.ascontiguousarray(points.T), centroids.T
    ):
        distances += (point_coords - centroid_coords[:, None]) ** 2
    return distances.T


def approx_sq_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances with one matrix product. Much faster, but subject to rounding error."""
    distances = points @ (-2 * centroids.T)
    distances += sq_norms(points)[:, None]
    distances += sq_norms(centroids)
    return np.maximum(distances, 0, out=distances)


def find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centroid index and squared distance. Ties go to the lowest index.

    Uses approximate distances first, then recomputes exact distances for near ties.
    """
    approx_distances = approx_sq_distances(centroids, points)
    nearest = approx_distances.argmin(axis=0)
    tolerance = 1e-9 * (sq_norms(points) + sq_norms(centroids).max())
    near_tie_mask = (approx_distances <= approx_distances.min(axis=0) + tolerance).sum(
        axis=0
    ) != 1
    if near_tie_mask.any():
        nearest[near_tie_mask] = sq_distances(points[near_tie_mask], centroids).argmin(
            axis=1
        )
    return nearest, ((points - centroids[nearest]) ** 2).sum(axis=1)


def sum_rows_by_label(
    labels: np.ndarray, rows: np.ndarray, n_labels: int
) -> np.ndarray:
    """Sum the rows for each label from 0 to ``n_labels - 1``."""
    return np.stack(
        [np.bincount(labels, column, n_labels) for column in rows.T], axis=1
    )
