"""Entry point for ``python -m material_ledger`` and ``spark-submit``."""

from material_ledger.cli import main

if __name__ == "__main__":
    main()
