"""DataFrame-to-DataFrame transformations, independent of input and output paths.

Most are lazy. Those that iterate or reuse an expensive result eagerly materialize it to the shared
directory.
"""
