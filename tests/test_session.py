import os
import subprocess
import sys

JOB = """
from kestrel.session import local_session, materialize
spark = local_session(2, 2)
assert materialize(spark.range(7)).count() == 7 and materialize(spark.range(3)).count() == 3
"""


def test_a_session_without_a_checkpoint_folder_stores_intermediate_data():
    """In a process of its own, since the folder is set once per session."""
    ran = subprocess.run([sys.executable, "-c", JOB], capture_output=True, text=True, timeout=300,
                         env={**os.environ, "PYTHONPATH": os.pathsep.join(sys.path)})
    assert ran.returncode == 0, ran.stderr
