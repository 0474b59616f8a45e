"""Column expressions for text, money, CSV lines and UTC time. All of them run in the JVM."""
