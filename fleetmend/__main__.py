"""Entry point for ``python -m fleetmend`` and for ``spark-submit``."""

from fleetmend.cli import main

if __name__ == "__main__":
    main()
