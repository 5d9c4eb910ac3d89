import subprocess
import sys

from ironquarry.llm.hash_index import Directory
from ironquarry.llm.sharing import broadcast_object


def test_broadcast_object_unpickles_without_package_installed(spark):
    broadcast = broadcast_object(spark, Directory.empty())
    script = (
        "import pickle, sys; sys.modules['ironquarry'] = None; "
        "print(pickle.load(open(sys.argv[1], 'rb')).depth)"
    )
    assert (
        subprocess.check_output([sys.executable, "-c", script, broadcast._path]).strip()
        == b"0"
    )
