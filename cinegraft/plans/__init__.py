"""End-to-end jobs: each public function takes ``(spark, root)``, where ``root`` is
the folder holding the input tables, and returns the job's result DataFrame.
Functions named ``write_*``/``export_*``/``store_*`` also publish files."""
