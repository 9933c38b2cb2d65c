"""Jobs from files to files, and the upkeep of stored tables.

An output that already exists is refused before any work starts. With ``replace`` a job overwrites what its own
application wrote there, or publishes a new version; it never removes a path that it was given. See
:mod:`wayfold.sources.outputs`. Input that cannot be used is written beside the output, to ``<output>.rejected``.
"""


def rejected_path(output_path: str) -> str:
    return f"{output_path.rstrip('/')}.rejected"
