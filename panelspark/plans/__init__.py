"""Jobs: compositions of sources and operators into published tables.

Every public function takes ``(spark, base_dir)`` - the session and the
folder holding the source tables - and returns a DataFrame without running
it.  Functions whose name starts with ``write_`` also persist their result.
"""
