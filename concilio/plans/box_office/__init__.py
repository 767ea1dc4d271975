"""Box-office listings and the weekly reports that are delivered for the listed films."""
