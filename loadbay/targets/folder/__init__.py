"""Tables stored as Parquet folders on shared storage, for datasets too large for a single database.

Each load writes a new folder with Spark's Parquet writer, and the table's manifest lists the
active folders. Publishing writes one small file regardless of the load size, and readers
see a snapshot of the rows that were listed when their read began.

    <database>/<schema>/<table>/_journal/000000000007.json    the manifest; the highest version is current
    <database>/<schema>/<table>/rows-<id>/                     the data files of one load
    <database>/<schema>/<table>/rows-<id>/loadbay_slice=3/     one slice (partition) of a load, with `slice_by`
"""
