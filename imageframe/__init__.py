"""imageframe: image collections as Spark DataFrames.

Images are rows of a Parquet table (path or id, header columns, metadata maps and the encoded
bytes). Every job is a DataFrame-to-DataFrame function, so Spark plans, partitions and shuffles the
work: ingest from folders, packed files and URL lists; header, metadata and EXIF filters; pixel
transforms and re-encoding; grey-histogram descriptors with PCA and exact L1 nearest-neighbour
search; patch means, scatter matrices and their eigenvectors; and face counting with a
user-supplied detector.
"""

__version__ = "0.1.0"
