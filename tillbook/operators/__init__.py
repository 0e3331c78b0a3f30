"""DataFrame-to-DataFrame transformations that compose with ``DataFrame.transform``."""
