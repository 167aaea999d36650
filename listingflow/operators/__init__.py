"""DataFrame-to-DataFrame transformations. Paths are supplied by ``plans`` and ``streaming``."""
