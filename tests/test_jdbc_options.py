"""Connection options of the JDBC sources and sinks (no database is contacted)."""

from fareloom.sources.jdbc import JdbcConnection


def test_none_user_becomes_default_and_password_is_dropped():
    for user in (None, "", "None"):
        opts = JdbcConnection("jdbc:x://h/db", user=user, password="None").for_append().options()
        assert opts["user"] == "default"
        assert "password" not in opts


def test_real_credentials_pass_through():
    # Made-up credentials for the test.
    opts = JdbcConnection("jdbc:x://h/db", driver="org.example.Driver", user="loader",
                          password="s3cret-for-test").options()
    assert opts == {"url": "jdbc:x://h/db", "driver": "org.example.Driver",
                    "user": "loader", "password": "s3cret-for-test"}


def test_reads_pass_the_given_user_unchanged():
    assert JdbcConnection("jdbc:x://h/db", user="None").options() == {"url": "jdbc:x://h/db", "user": "None"}
    assert JdbcConnection("jdbc:x://h/db").options() == {"url": "jdbc:x://h/db"}
