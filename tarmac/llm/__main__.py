"""Command-line interface: ``python -m tarmac.llm NAME DATA_DIR [options]``, also usable with ``spark-submit``."""

from collections.abc import Sequence

from tarmac.__main__ import build_parser, deliver
from tarmac.catalog import entry_points
from tarmac.session import build_session
from tarmac.sources.scratch import temporary_scratch


def main(argv: Sequence[str] | None = None) -> None:
    functions = entry_points(["llm"])
    options = vars(
        build_parser(
            "tarmac.llm", "Run a corpus operator on Spark.", functions, {}
        ).parse_args(argv)
    )
    function = functions[options.pop("name")]
    output = options.pop("output")
    spark = build_session(options.pop("master"))
    with temporary_scratch(spark):
        deliver(function(spark, **options), output)


if __name__ == "__main__":
    main()
