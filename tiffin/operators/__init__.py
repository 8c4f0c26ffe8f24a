"""Reusable DataFrame operators.  None of them knows about orders or
restaurants; the jobs in ``tiffin.plans`` bind them to the domain tables."""
