"""The entry point for `python -m trackloom` and for `spark-submit`."""

from trackloom.cli import main

if __name__ == "__main__":
    main()
