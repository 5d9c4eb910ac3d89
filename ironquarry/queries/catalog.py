"""Registry of the predefined queries by name, used by the CLI."""

import inspect

from ironquarry.queries import archive, builds, files, publishing, repos

QUERIES = {
    name: function
    for module in (archive, repos, files, builds, publishing)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
