"""DataFrame-to-DataFrame transformations. They take no paths and write no outputs."""
