"""Column expressions that run in the JVM and behave identically with ANSI mode on or off."""
