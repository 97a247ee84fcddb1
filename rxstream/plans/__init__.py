"""The jobs and reports, declared as DataFrame plans over message frames and tables."""
