"""Point-of-sale analytics on Spark: sales reports, register reports, menu and
inventory views, order intake and catalogue changes, as DataFrame jobs."""

from .sources.tables import Tables

__all__ = ["Tables"]
