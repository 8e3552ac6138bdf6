"""Access files by path from executor tasks, for formats that Spark cannot read natively."""

from urllib.parse import quote

from pyarrow import fs

from fleetwatt.session import register_pickle_by_value

register_pickle_by_value(__name__)


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path with a scheme to its Arrow file system (local, HDFS, S3 or GCS) and the path within it."""
    # A Hadoop path, unlike a URI, is not percent-encoded.
    return fs.FileSystem.from_uri(quote(path, safe=":/@").replace("s3a://", "s3://"))
