"""Where published storage roots live for the Python code on executors.

Spark reads any Hadoop URI itself.  Copies, however, are written by Python
workers through the local file system, as the result table promises paths
such as ``file:/mnt/trimmed/...``.  A :class:`Mounts` mapping says where such
a published root is reachable from the cluster (a FUSE mount, a shared
volume, or in tests a scratch folder), so the reported paths stay the
published ones while the bytes go to the right place.
"""

from __future__ import annotations

from dataclasses import dataclass, field


def strip_file_scheme(uri: str) -> str:
    """Remove one leading lower-case ``file:`` scheme, as normalize_path does."""
    return uri[5:] if uri.startswith("file:") else uri


@dataclass(frozen=True)
class Mounts:
    """Published URI prefix -> location reachable from the cluster.

    Keys and values are folder URIs or plain paths; the longest matching key
    wins.  An empty mapping means published paths are used as they are.
    """

    roots: dict = field(default_factory=dict)

    def _match(self, uri: str):
        best = None
        for key in self.roots:
            p = key.rstrip("/")
            if uri == p or uri.startswith(p + "/"):
                if best is None or len(p) > len(best[1]):
                    best = (key, p)
        return best

    def physical_uri(self, uri: str) -> str:
        """The URI Spark should read for a published URI."""
        hit = self._match(uri)
        if hit is None:
            return uri
        key, pub = hit
        return self.roots[key].rstrip("/") + uri[len(pub):]

    def local_path(self, uri: str) -> str:
        """The local file-system path Python code opens for a published URI."""
        return strip_file_scheme(self.physical_uri(uri))

    def published_root(self, published: str) -> tuple[str, str]:
        """(published root, physical root) for a folder URI."""
        published = published.rstrip("/")
        return published, self.physical_uri(published).rstrip("/")
