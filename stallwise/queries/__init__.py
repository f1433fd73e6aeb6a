"""The library's entry points: functions that take a SparkSession and a folder of tables.

Jobs that write also accept an `output_dir`. Rerunning with the same one resumes or refreshes the
output; if it is omitted, the job starts from scratch in the cluster's shared folder.
"""
