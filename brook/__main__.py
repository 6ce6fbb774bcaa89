from brook.cli import main

main()
