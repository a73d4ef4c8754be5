"""Jobs, grouped by topic.

Each job is exposed as a descriptively named DataFrame function and as a named query
``(spark, data_dir)`` that runs it on the tables in a directory. Queries that can be expressed in
plain SQL have a reference ``.sql`` file of the same name next to them.
"""
