"""CLI entry point for `python -m dispense_recon`."""

from dispense_recon.cli import main

if __name__ == "__main__":
    main()
