"""Amount formatting for dashboards."""

from ledgerloom.functions.sql import case_when


def format_rupees(crore: str) -> str:
    """Format a decimal amount in crore as `₹512 Cr`, `₹48 K` (thousand crore) or `₹1.2 L Cr` (lakh)."""
    unit_branches = {
        f"abs({crore}) >= 100000": f"round({crore} / 100000, 1) || ' L Cr'",
        f"abs({crore}) >= 1000": f"round({crore} / 1000) || ' K'",
    }
    return "'₹' || " + case_when(unit_branches, otherwise=f"round({crore}) || ' Cr'")
