"""Entry file: ``python -m qualm`` or ``spark-submit ... qualm/__main__.py``; see :mod:`qualm.cli`."""

from qualm.cli import main

if __name__ == "__main__":
    main()
