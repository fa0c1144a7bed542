"""``python -m adscreen.llm <query> <data_dir> <output>``: run a predefined query and write the result as Parquet."""

from argparse import ArgumentParser
from inspect import getmembers, isfunction

from adscreen.llm import queries
from adscreen.session import build_session
from adscreen.sources.tables import write_dataset


def main() -> None:
    queries_by_name = {
        name: query
        for name, query in getmembers(queries, isfunction)
        if query.__module__ == queries.__name__ and not name.startswith("_")
    }
    parser = ArgumentParser(
        prog="adscreen.llm", description="Prepare training data for language models."
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("data_dir", help="folder of the Parquet tables")
    parser.add_argument("output", help="a path that does not exist yet")
    args = parser.parse_args()
    write_dataset(
        queries_by_name[args.query](build_session(), args.data_dir), args.output
    )


if __name__ == "__main__":
    main()
