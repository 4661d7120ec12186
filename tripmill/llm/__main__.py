"""Run one corpus query over a data folder and write its result as Parquet."""

import argparse

from tripmill.llm.queries import QUERIES
from tripmill.session import build_session


def main() -> None:
    """Run the query specified on the command line."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(prog="tripmill.llm", description=__doc__)
    parser.add_argument("name", choices=queries_by_name)
    parser.add_argument("data_dir")
    parser.add_argument("output", help="a folder that doesn't exist yet")
    args = parser.parse_args()
    with build_session(args.name) as spark:
        queries_by_name[args.name](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
